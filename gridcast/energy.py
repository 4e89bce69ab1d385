"""Fixed vocabulary of the electricity workload."""

from __future__ import annotations

# Country codes used in landed file names, with their fixed ids (not positional).
COUNTRY_IDS = {
    "SP": 0,
    "UK": 1,
    "DE": 2,
    "DK": 3,
    "SE": 4,
    "HU": 5,
    "IT": 6,
    "PO": 7,
    "NL": 8,
}

# Countries left out of the modelling tables (the UK, id 1).
EXCLUDED_COUNTRY_IDS = [1]

# All country ids, in id order, for the wide layouts.
ALL_COUNTRY_IDS = sorted(COUNTRY_IDS.values())

# Country ids that remain for modelling.
MODELLED_COUNTRY_IDS = [c for c in ALL_COUNTRY_IDS if c not in EXCLUDED_COUNTRY_IDS]

# Production type codes B01 to B20.
PSR_TYPES = [f"B{i:02d}" for i in range(1, 21)]

# Production types counted as green when modelling.
GREEN10 = ["B01", "B09", "B10", "B11", "B12", "B13", "B15", "B16", "B18", "B19"]

# Production types counted as green in the wide table: GREEN10 plus B14 and B17.
GREEN12 = ["B01", "B09", "B10", "B11", "B12", "B13", "B14", "B15", "B16", "B17", "B18", "B19"]

# Production type given to load rows.
LOAD_TYPE = "All"

# Series modelled per country: load and the ten green types.
MODEL_SERIES = ["load"] + GREEN10

# Document types of the market documents.
DOC_GENERATION = "A75"
DOC_LOAD = "A65"
