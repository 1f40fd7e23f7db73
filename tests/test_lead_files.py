"""Lead CSV files and saved ledgers: golden cases built here.

All names, phones and identifiers are made up for the test.
"""

import csv
import io
from datetime import datetime

from leadsmith.operators import ledger
from leadsmith.plans import files as FL
from leadsmith.plans.build import Captures
from leadsmith.sources.lead_files import read_lead_files

RAW_HEAD = "Nom de l'entreprise,Activité,Téléphone,Adresse,Code Postal,Ville,Département,Lien détaillé"
FINAL_HEAD = ("Nom de l'entreprise;Activité;Téléphone;Adresse;Code Postal;Ville;Département;Lien détaillé;SIRET;"
              "Code_NAF;Typologie;SIREN;Forme_juridique;Creation_entreprise;Autres_denominations;Nom_Dirigeant")

FILES = [
    # comma file with a byte-order mark, a quoted newline, doubled quotes, an empty line and a short row;
    # the ';' in a data row must not change the delimiter
    (1, "exports/06/boulangerie/input.csv",
     "﻿" + RAW_HEAD + "\r\n"
     '"Le ""Fournil""\nde Nice",boulangerie,04 93 00 00 01,1 rue A; bis,06000,Nice,06,https://annuaire.example/pros/1\r\n'
     "\r\n"
     "Court,plombier\r\n"),
    # semicolon file with the 16 final columns
    (2, "exports/75/plombier/output_final.csv",
     FINAL_HEAD + "\n"
     '  Plomberie Sud ;plombier; +33 1 40 00 00 02 ;;;;;;;;;;;;;"Dirigeant Hugo Valtier ; Ana"\n'
     "Sans Tel;plombier;12;;;;;;;;;;;;;Hugo Valtier\n"
     'Sans Nom Valide;plombier;01 40 00 00 03;;;;;;;;;;;;;"SARL Exemple ; gérant"\n'),
    # tab file
    (3, "exports/13/bar/output_final.csv",
     FINAL_HEAD.replace(";", "\t") + "\n" + "\t".join(["Bar du Port", "bar", "0491000004"] + [""] * 12 + ["MARTIN Claire"]) + "\n"),
]


def _exports(spark):
    return spark.createDataFrame(FILES, "file_id bigint, path string, body string")


def test_read_lead_files(spark):
    recs = {(r["file_id"], r["row_no"]): r for r in read_lead_files(_exports(spark)).collect()}
    assert sorted(recs) == [(1, 1), (1, 2), (2, 1), (2, 2), (2, 3), (3, 1)]
    first = recs[(1, 1)]
    assert first["name"] == 'Le "Fournil"\nde Nice'
    assert first["street"] == "1 rue A; bis"
    assert first["detail_url"] == "https://annuaire.example/pros/1"
    assert first["siret"] == "" and first["officer"] == ""
    short = recs[(1, 2)]
    assert (short["name"], short["activity"], short["phone"], short["city"]) == ("Court", "plombier", "", "")
    assert recs[(2, 1)]["name"] == "  Plomberie Sud "
    assert recs[(2, 1)]["officer"] == "Dirigeant Hugo Valtier ; Ana"
    assert recs[(3, 1)]["officer"] == "MARTIN Claire"


def test_clean_only_run(spark, tmp_path):
    out = FL.clean_lead_files(_exports(spark), str(tmp_path / "clean"))
    kept = sorted((r["file_id"], r["row_no"], r["name"], r["phone"], r["officer"]) for r in out.leads.collect())
    assert kept == [(2, 1, "Plomberie Sud", "0140000002", "Hugo Valtier"),
                    (3, 1, "Bar du Port", "0491000004", "MARTIN Claire")]
    funnel = {r["file_id"]: tuple(r)[1:] for r in out.funnel.collect()}
    # file 2: one kept (name changed), one without phone, one without a valid officer
    assert funnel[2] == (3, 1, 1, 1, 1, 100.0 / 3)
    assert funnel[3] == (1, 0, 0, 1, 0, 100.0)


SNAPSHOTS = [
    (1, datetime(2026, 5, 1), '{"06": {"secteurs": {"boulangerie": {"status": "done", "rows": 12, '
                              '"updated_at": "2026-04-30T10:00:00"}, "plombier": {"status": "failed", "rows": null}}},'
                              ' "13": {"status": "done", "rows": 4}}'),
    (2, datetime(2026, 5, 2), '{"75": {"secteurs": {"bar": {"status": "in_progress"'),
    (3, datetime(2026, 5, 3), ""),
]


def test_read_saved_ledgers(spark):
    snaps = spark.createDataFrame(SNAPSHOTS, "snapshot_id bigint, written_at timestamp_ntz, body string")
    got = sorted(tuple(r) for r in ledger.read_ledger_snapshots(snaps).collect())
    assert got == [(1, "06", "boulangerie", "done", 12, datetime(2026, 4, 30, 10, 0, 0)),
                   (1, "06", "plombier", "failed", None, None)]


def test_ledger_export_reads_back(spark):
    events = spark.createDataFrame(
        [(1, "06", "boulangerie", "in_progress", None, datetime(2026, 4, 30, 9, 0, 0)),
         (2, "06", "boulangerie", "done", 12, datetime(2026, 4, 30, 10, 0, 0, 500000)),
         (3, "06", "plombier", "failed", None, datetime(2026, 4, 30, 11, 0, 0)),
         (4, "2A", "bar_tabac", "done", 3, datetime(2026, 5, 1, 8, 30, 0))],
        ledger.LEDGER_SCHEMA)
    state = ledger.upsert_ledger(events)
    docs = ledger.ledger_documents(state)
    body = "{" + ", ".join(f'"{r["dept"]}": {r["doc"]}' for r in docs.collect()) + "}"
    snaps = spark.createDataFrame([(9, datetime(2026, 5, 2), body)], "snapshot_id bigint, written_at timestamp_ntz, body string")
    back = sorted(tuple(r)[1:] for r in ledger.read_ledger_snapshots(snaps).collect())
    want = sorted((r["dept"], r["sector_slug"], r["status"], r["rows"], r["updated_at"]) for r in state.collect())
    assert back == want


DETAIL = ("https://annuaire.example/pros/1", '<dl class="info-etablissement"><dt>SIRET</dt><dd><strong>11111111100011</strong></dd></dl>'
          '<dl class="info-entreprise"><dt>SIREN</dt><dd><strong>111111111</strong></dd></dl>')
COMPANY = {k: f"https://registre.example/entreprise/{k}" for k in ("111111111", "222222222")}
OWN_COLUMNS = [
    # A raw file with two columns of its own and one legal column, which only linked records have replaced.
    (1, "exports/06/bar/input.csv", "Note;Nom de l'entreprise;Téléphone;SIREN;Lien détaillé;Note\n"
     'première; Bar A ;04 93 00 00 01;999999999;https://annuaire.example/pros/1 ;"a;""b"""\n'
     "deux;Bar B;0493000002;222222222;;;surplus\ntrois;Bar C;12;;;\nquatre;Bar D;0493000004\n"),
    (2, "exports/06/bar/output_enriched.csv", "SIREN,Nom_Dirigeant,Téléphone,X\n222222222,Old Name,0493000005,x\n"),
    (3, "exports/06/bar/output_final.csv", "Nom_Dirigeant,Téléphone\nHugo Valtier,0493000006\n,0493000007\n"),
    (4, "exports/06/bar/output_final.csv", "Nom_Dirigeant,Téléphone\n,0493000006\n"),
    (5, "exports/06/bar/other.csv", "Nom_Dirigeant,Téléphone\nHugo Valtier,0493000006\n"),
]


def _lookups(spark):
    time = datetime(2026, 5, 1)
    people = {"111111111": "Ana Bertin", "222222222": "Luc Morand"}
    page = "url string, html string, fetched_at timestamp_ntz"
    search = [(key, url, "<p></p>", time) for key, url in COMPANY.items()]
    company = [(url, f'<a href="/dirigeant/1">{people[key]}</a>', time) for key, url in COMPANY.items()]
    return Captures(None, spark.createDataFrame([(*DETAIL, time)], page), spark.createDataFrame(
        search, "lookup_key string, final_url string, html string, fetched_at timestamp_ntz"), spark.createDataFrame(company, page), None, None, None)


def _read(folder):
    return {int(d.name[8:]): list(csv.reader(io.StringIO("".join(f.read_text() for f in sorted(d.glob("*.txt"))))))
            for d in folder.glob("file_id=*")}


def test_finished_files_keep_their_own_columns(spark, tmp_path):
    exports = spark.createDataFrame(OWN_COLUMNS, "file_id bigint, path string, body string")
    got = {(r.file_id, r.row_no): (r.header, r.fields) for r in FL.finish_lead_files(exports, _lookups(spark), str(tmp_path / "out")).collect()}
    head = ["Note", "Nom de l'entreprise", "Téléphone", "SIREN", "Lien détaillé", "Note", "SIRET", "Code_NAF", "Typologie",
            "Forme_juridique", "Creation_entreprise", "Autres_denominations", "Nom_Dirigeant"]
    want = {
        (1, 1): (head, ["première", "Bar A", "0493000001", "111111111", DETAIL[0], 'a;"b"', "11111111100011", *[""] * 5, "Ana Bertin"]),
        (1, 2): (head, ["deux", "Bar B", "0493000002", "222222222", "", "", *[""] * 6, "Luc Morand"]),
        (2, 1): (["SIREN", "Nom_Dirigeant", "Téléphone", "X"], ["222222222", "Luc Morand", "0493000005", "x"]),
        (3, 1): (["Nom_Dirigeant", "Téléphone"], ["Hugo Valtier", "0493000006"]),
    }
    assert got == want
    written = _read(tmp_path / "out")
    assert written == {n: [want[n, 1][0], *[v[1] for k, v in want.items() if k[0] == n]] for n in (1, 2, 3)}


def test_enriched_files_keep_their_own_columns(spark, tmp_path):
    exports = spark.createDataFrame(OWN_COLUMNS, "file_id bigint, path string, body string")
    rows = FL.enrich_lead_files(exports, _lookups(spark), str(tmp_path)).collect()
    assert len(rows) == 4
    enriched, final = (_read(tmp_path / name)[1] for name in ("output_enriched", "output_final"))
    assert enriched[0] == final[0][:-1] and final[0][:2] == ["Note", "Nom de l'entreprise"] and final[0][-1] == "Nom_Dirigeant"
    assert [r[3] for r in enriched[1:]] == ["111111111", "222222222", "", ""]
    assert [r[0] for r in final[1:]] == ["première", "deux", "trois", "quatre"] and final[1][-1] == "Ana Bertin"
