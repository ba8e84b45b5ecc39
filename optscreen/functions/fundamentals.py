"""Picking the eight fundamentals fields out of a provider JSON payload."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from optscreen.functions.parsing import nan_to_null
from optscreen.schemas import FUNDAMENTAL_FIELDS

# Payload keys as they appear in the JSON, with exact case.
# Texts are read as variants first, which tell a JSON string from a number.
PAYLOAD_SCHEMA = T.StructType([T.StructField(k, T.VariantType() if isinstance(t, T.StringType) else t) for k, _, t in FUNDAMENTAL_FIELDS])

# Keys the provider is expected to send.
EXPECTED_PAYLOAD_KEYS = [k for k, _, _ in FUNDAMENTAL_FIELDS]


def fundamentals_struct(payload) -> Column:
    """Parse a payload into a struct of the eight fields.

    Absent keys, JSON nulls and values of the wrong JSON type (a quoted
    number, a fraction for an integer field) come out null; other keys are
    ignored. Integral numbers fill double fields.
    """
    payload = F.col(payload) if isinstance(payload, str) else payload
    return F.from_json(payload, PAYLOAD_SCHEMA, {"mode": "PERMISSIVE"})


def extract_fundamentals(df: DataFrame, payload_col: str = "payload") -> DataFrame:
    """Replace ``payload`` with the eight cache columns; NaN becomes null."""
    parsed = fundamentals_struct(payload_col)
    cols = []
    for key, name, typ in FUNDAMENTAL_FIELDS:
        value = parsed.getField(key)
        if isinstance(typ, T.DoubleType):
            # JSON has no infinite numbers; one can only come from a quoted word.
            value = F.when(F.abs(value) != float("inf"), nan_to_null(value))
        elif isinstance(typ, T.StringType):
            value = F.when(F.schema_of_variant(value) == "STRING", F.variant_get(value, "$", "string"))
        cols.append(value.alias(name))
    keep = [c for c in df.columns if c != payload_col]
    return df.select(*keep, *cols)
