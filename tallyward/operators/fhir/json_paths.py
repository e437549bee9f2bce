"""Discover every JSON field path in the raw resources.

This is the only place where rows are processed in Python. No Spark expression traverses JSON of arbitrary depth,
and unnesting level by level would shuffle every node of every resource to count each path once per resource.
Instead, each task emits only its pre-aggregated path counts.
"""

import json
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from tallyward.functions.expressions import named_columns
from tallyward.operators.fhir.schemas import CLAIM
from tallyward.operators.relational import aggregate_as_scalar
from tallyward.sources.scratch import materialize

# Keywords that mark a claim's numeric ".value" path as a likely monetary amount.
_MONEY_PATTERN = "amount|money|adjudication|benefit|cost|payment|total"

# Matches one JSON token: a string, bracket, number or literal.
_TOKEN_PATTERN = re.compile(r'"(?:[^"\\]++|\\.)*+"|[\[\]{}]|[^\s"\[\]{},:]+')

# Bit flags describing the values observed at a path within one resource.
_FILLED = 1
_OBJECT = 2
_ARRAY = 4
_NUMBER = 8
_TOP_LEVEL = 16
_TYPE_FLAGS = {
    dict: _FILLED | _OBJECT,
    list: _FILLED | _ARRAY,
    int: _FILLED | _NUMBER,
    float: _FILLED | _NUMBER,
    str: _FILLED,
    bool: _FILLED,
    type(None): 0,
}


def _count_paths(resources: DataFrame) -> DataFrame:
    """Count resources by type, path and flag combination within each Arrow batch.

    The helpers are nested so they are serialized with the task and executors do not need this package installed.
    """

    def parse_json(text: str) -> dict:
        """Parse JSON, falling back to a stack-based parser if the nesting exceeds Python's recursion limit."""
        try:
            return json.loads(text, parse_int=float)
        except RecursionError:
            stack: list[list] = [[]]
        for token in _TOKEN_PATTERN.findall(text):
            if token in "[{":
                stack.append([])
            elif token in "]}":
                members = stack.pop()
                stack[-1].append(
                    members if token == "]" else dict(zip(members[::2], members[1::2]))
                )
            else:
                stack[-1].append(json.loads(token, parse_int=float))
        return stack[0][0]

    def get_path_flags(resource: dict) -> dict[str, int]:
        flags_by_path = dict.fromkeys(resource, _TOP_LEVEL)
        pending = list(resource.items())
        while pending:
            path, value = pending.pop()
            flags_by_path[path] = flags_by_path.get(path, 0) | _TYPE_FLAGS[type(value)]
            if type(value) is dict:
                pending += [(f"{path}.{key}", child) for key, child in value.items()]
            elif type(value) is list:
                pending += [(f"{path}[]", element) for element in value or [None]]
        return flags_by_path

    def count_batch_paths(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: dict[str, Counter] = {}
            for resource_type, text in zip(
                *(column.to_pylist() for column in batch.columns), strict=True
            ):
                counts.setdefault(resource_type, Counter()).update(
                    get_path_flags(parse_json(text)).items()
                )
            records = [
                {
                    "resource_type": resource_type,
                    "path": path,
                    "traits": flags,
                    "resources": count,
                }
                for resource_type, path_counts in counts.items()
                for (path, flags), count in path_counts.items()
            ]
            if records:
                yield pa.RecordBatch.from_pylist(records)

    schema = "resource_type STRING, path STRING, traits BIGINT, resources BIGINT"
    return resources.select("resource_type", "raw_json").mapInArrow(
        count_batch_paths, schema
    )


def profile_paths(bronze: DataFrame) -> DataFrame:
    """Profile every path by resource type: its structure, missing count and whether it is a likely monetary amount.

    Nested keys are joined with dots, and the elements of an array at ``a`` have the path ``a[]``.
    """
    path_aggs = named_columns(
        traits="bit_or(traits)", filled=f"sum(if(traits & {_FILLED} > 0, resources, 0))"
    )
    paths = materialize(
        _count_paths(bronze.filter("valid_resource"))
        .groupBy("resource_type", "path")
        .agg(*path_aggs)
    )
    # Every valid resource has one of three resourceType values, so that path gives the resource count per type.
    resource_counts = aggregate_as_scalar(
        paths.filter("path = 'resourceType'"),
        of="map_from_entries(collect_list(struct(resource_type, filled)))",
    )
    is_money_path = f"resource_type = '{CLAIM}' AND endswith(path, '.value') AND lower(path) RLIKE '{_MONEY_PATTERN}'"
    return paths.withColumn("sizes", resource_counts).select(
        "resource_type",
        "path",
        *named_columns(
            is_top_level=f"traits & {_TOP_LEVEL} > 0",
            is_array=f"traits & {_ARRAY} > 0 OR endswith(path, '[]')",
            is_object=f"traits & {_OBJECT} > 0",
            missing_count="sizes.of[resource_type] - filled",
            is_amount_candidate=f"{is_money_path} AND traits & {_NUMBER} > 0",
        ),
    )
