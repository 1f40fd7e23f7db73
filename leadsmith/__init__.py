"""leadsmith: turn captured business-directory and company-registry pages into clean lead tables.

Every job is a DataFrame transformation over tables of already-captured pages; nothing here fetches
pages or drives a browser.  Subpackages:

* ``functions`` -- Column expressions (phones, names, links, addresses, slugs, whitespace).
* ``sources``   -- scans of captured pages, list files, ledgers, lead CSV files and the result store,
  plus the writers that publish them.
* ``operators`` -- extraction, enrichment, cleaning, ledger and report jobs.
* ``plans``     -- whole runs: capture stage, enrich-only, clean-only and the full build.
* ``streaming`` -- incremental runs driven by Structured Streaming.
"""

from leadsmith.profile import SiteProfile, DEFAULT_PROFILE

__all__ = ["SiteProfile", "DEFAULT_PROFILE"]
