"""Expose the adjudication code dictionary as a map column for lookups inside nested arrays."""

import json

from pyspark.sql import DataFrame
from pyspark.sql.functions import from_json, lit, struct

from tallyward.operators.fhir.schemas import string_struct
from tallyward.operators.validation import require_columns

# Published adjudication code lists have a few hundred entries, so exceeding this limit indicates the wrong input.
MAX_DICTIONARY_ROWS = 100_000


def with_dictionary(
    bronze: DataFrame, dictionary: DataFrame | None, *fields: str
) -> DataFrame:
    """Add ``dictionary``, a constant map from ``adjudication_code`` to the given string fields (empty if ``None``).

    Duplicate rows and rows with a null code are ignored. Raises ``ValueError`` if a code has conflicting entries.
    """
    entries = {} if dictionary is None else _collect_entries(dictionary, fields)
    return bronze.withColumn(
        "dictionary",
        from_json(lit(json.dumps(entries)), f"MAP<STRING, {string_struct(*fields)}>"),
    )


def _collect_entries(
    dictionary: DataFrame, fields: tuple[str, ...]
) -> dict[str, dict[str, str]]:
    require_columns(
        dictionary.columns, ("adjudication_code", *fields), "adjudication dictionary"
    )
    rows_with_code = dictionary.dropna(subset="adjudication_code").select(
        "adjudication_code", struct(*fields)
    )
    collected_rows = rows_with_code.limit(MAX_DICTIONARY_ROWS + 1).collect()
    if len(collected_rows) > MAX_DICTIONARY_ROWS:
        raise ValueError(
            f"The adjudication dictionary has more than {MAX_DICTIONARY_ROWS:,} rows."
        )
    entries = {code: entry.asDict() for code, entry in collected_rows}
    if conflicting_codes := sorted(
        {code for code, entry in collected_rows if entry.asDict() != entries[code]}
    ):
        raise ValueError(
            f"The adjudication dictionary gives several meanings to: {', '.join(conflicting_codes)}."
        )
    return entries
