"""Bronze to silver: cast, flatten, deduplicate, require, gate, stamp.

The order of the steps is part of the meaning: a key's survivor is chosen
before the required-column and rule checks, so a bad newest version
displaces an older good one and that key is left out of silver.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.json import nested_types, numbers_as_written, parse_json
from strata.functions.rules import Rule, rules_from_rows
from strata.operators.flatten import flatten
from strata.operators.quality import REJECTED, STATUS, Gate, gate, stamp_processed
from strata.operators.transform import keep_first, rename, safe_cast
from strata.spec import SourceSpec

LINEAGE = ("_source_file", "_landed_at")
# Columns that the ingest adds to a bronze table.
OWN_COLUMNS = ("_rescued_data", "_PipelineRunId", "_IngestionTimestamp", *LINEAGE)


def json_fields(line: str, keys: Sequence[str]) -> list[Column]:
    """Top-level values of a JSON-lines column as text (objects as JSON text)."""
    m = F.from_json(numbers_as_written(F.col(line)), "map<string,string>")
    return [m.getItem(k).alias(k) for k in keys]


def typed(raw: DataFrame, spec: SourceSpec, keep: Sequence[str] = ()) -> DataFrame:
    """Business columns with their target types (JSON parsed and flattened).

    Accepts delivered rows (a JSON feed as one ``json_column`` per line) or
    bronze rows (top-level keys already split into text columns).  ``keep``
    names extra columns (such as lineage) carried along unchanged.
    """
    extra = [c for c in keep if c in raw.columns]
    top = spec.landing_columns()
    if spec.json_column and spec.json_column in raw.columns and spec.json_column not in top:
        raw = raw.select(*json_fields(spec.json_column, top), *extra)
    present = [F.col(c) if c in raw.columns else F.lit(None).cast("string").alias(c) for c in top]
    df = raw.select(*present, *extra)
    if spec.nested:
        df = df.withColumns({c: parse_json(c, schema) for c, schema in spec.nested.items()})
        df = rename(flatten(df), spec.renames)
    else:
        df = safe_cast(rename(df, spec.renames), spec.types)
    return df.select(*spec.typed_columns(), *extra)


def deduplicated(df: DataFrame, spec: SourceSpec) -> DataFrame:
    """One row per key; a source without keys keeps every row."""
    return keep_first(df, spec.keys, spec.order) if spec.keys else df


def spec_from_registry(name: str, registry: Sequence, stored: Sequence[str]) -> SourceSpec:
    """The specification of a source that only the control tables know.

    ``registry`` has the source's rows of column_name and expected_datatype;
    stored columns that it lacks stay text.  No key and no column is required.
    """
    types = {r["column_name"]: r["expected_datatype"] for r in registry}
    columns = [c for c in stored if c not in OWN_COLUMNS]
    columns = [*columns, *(c for c in types if c not in columns)]
    return SourceSpec(name, tuple(columns), {c: types.get(c, "string") for c in columns})


def with_found_structure(bronze: DataFrame) -> DataFrame:
    """Flatten the nested JSON that text columns of a bronze table hold, by the structure found in it."""
    found = nested_types(bronze, [c for c in bronze.columns if c not in OWN_COLUMNS])
    return flatten(bronze.withColumns({c: parse_json(f"`{c}`", kind) for c, kind in found.items()}))


def rules_for(spec: SourceSpec, rule_rows: Sequence) -> list[Rule]:
    return rules_from_rows(rule_rows, spec.name, skip=spec.skip_rules)


def refine(raw: DataFrame, spec: SourceSpec, rules: Sequence[Rule]) -> Gate:
    """Typed, deduplicated and classified rows of one source."""
    return gate(deduplicated(typed(raw, spec), spec), spec.required, rules)


@dataclass
class Refined:
    spec: SourceSpec
    gate: Gate
    at: Column

    @property
    def silver(self) -> DataFrame:
        cols = list(self.spec.typed_columns())
        return stamp_processed(self.gate.valid.select(*cols), self.at, rejected=False)

    @property
    def reject(self) -> DataFrame:
        cols = list(self.spec.typed_columns())
        rows = self.gate.classified.filter(F.col(STATUS) == REJECTED).select(*cols, "RejectReason")
        return stamp_processed(rows, self.at, rejected=True).select(
            *cols, "_ProcessedTimestamp", "_IsRejected", "RejectReason"
        )


def refine_source(raw: DataFrame, spec: SourceSpec, rule_rows: Sequence, at: Column) -> Refined:
    return Refined(spec, refine(raw, spec, rules_for(spec, rule_rows)), at)

