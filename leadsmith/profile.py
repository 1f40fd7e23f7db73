"""Site profile: every site-specific constant the jobs depend on, in one replaceable object."""

from __future__ import annotations

from dataclasses import dataclass, field


# Phrases deleted from an officer field before a name is picked, in the order they are applied.
BOILERPLATE_PHRASES = (
    "il sagit du nom de naissance",
    "nom de naissance du dirigeant",
    "nom de naissance",
    "dirigeant",
    "voir plus",
    "tous les",
    "autres personnes",
)

# Words (compared lower-cased) that disqualify a candidate person name: roles, company words, titles.
EXCLUDED_NAME_WORDS = (
    "président", "directeur", "gérant", "administrateur", "commissaire",
    "société", "entreprise", "sarl", "sas", "sa", "eurl", "sci",
    "représentant", "monsieur", "madame", "mademoiselle",
)

# Upper-case letters accepted at the start of a name word; lower-case letters accepted after it.
NAME_UPPER = "A-ZÀÂÄÇÉÈÊËÎÏÔÖÙÛÜ"
NAME_LOWER = "a-zàâäçéèêëîïôöùûü"

# The French CSV headers of the lead record, in file order, with the column names used here.
LEAD_HEADERS = (
    ("Nom de l'entreprise", "name"),
    ("Activité", "activity"),
    ("Téléphone", "phone"),
    ("Adresse", "street"),
    ("Code Postal", "postcode"),
    ("Ville", "city"),
    ("Département", "address_dept"),
    ("Lien détaillé", "detail_url"),
    ("SIRET", "siret"),
    ("Code_NAF", "naf_code"),
    ("Typologie", "establishment_type"),
    ("SIREN", "siren"),
    ("Forme_juridique", "legal_form"),
    ("Creation_entreprise", "created_text"),
    ("Autres_denominations", "other_names"),
    ("Nom_Dirigeant", "officer"),
)

RAW_FIELDS = tuple(c for _, c in LEAD_HEADERS[:8])
LEGAL_FIELDS = tuple(c for _, c in LEAD_HEADERS[8:15])
LEAD_FIELDS = tuple(c for _, c in LEAD_HEADERS)


@dataclass(frozen=True)
class SiteProfile:
    """Base URLs, word lists and thresholds of one directory/registry pair."""

    directory_base: str = "https://annuaire.example"
    registry_base: str = "https://registre.example"
    boilerplate: tuple = BOILERPLATE_PHRASES
    excluded_words: tuple = EXCLUDED_NAME_WORDS
    # Consecutive reachable pages with cards but no phone that mark a unit as blocked.
    blocked_streak: int = 3
    # Status shown for a planned unit the ledger has never recorded ("to do").
    todo_status: str = "à faire"
    extra: dict = field(default_factory=dict)

    @property
    def search_prefix(self) -> str:
        return self.registry_base + "/recherche?q="


DEFAULT_PROFILE = SiteProfile()
