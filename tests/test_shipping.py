"""The page and CSV parsers run in a Python process that cannot import this package, as on executors
without an installed copy: their closures are shipped by value."""

import os
import subprocess
import sys

import pytest
from pyspark import cloudpickle

from leadsmith.operators import parsing
from leadsmith.sources import lead_files

CHILD = r"""
import pickle, sys
for p in list(sys.path):
    if p in ("", "."):
        sys.path.remove(p)
try:
    import leadsmith  # must not be importable here
    print("IMPORTABLE")
    sys.exit(0)
except ImportError:
    pass
listing, csv_body = pickle.load(sys.stdin.buffer)
out = listing('<ul><li class="bi" id="bi-7"><h3>Maison Test</h3></li></ul>')
print(out["n_cards"], out["cards"][0]["name"])
header, records = csv_body("Nom de l'entreprise;Téléphone\nA;1\n")
print(len(records))
"""


def test_parsers_run_without_the_package(tmp_path):
    payload = cloudpickle.dumps((lambda h: parsing._listing(h, False), lead_files.parse_body))
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", CHILD], input=payload, capture_output=True, cwd=str(tmp_path),
                          env=env, timeout=120)
    assert done.returncode == 0, done.stderr.decode()
    if done.stdout.decode().startswith("IMPORTABLE"):
        pytest.skip("the package is installed in this interpreter, so no package-free process exists")
    assert done.stdout.decode().split() == ["1", "Maison", "Test", "1"]
