"""Running a list of presets and lookups in one go."""

from __future__ import annotations

import logging
import re
from collections.abc import Iterable

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pennant.plans import presets
from pennant.plans.storage import publication, published_path, write_verified

#: What runs when no requests are given: every preset, and one lookup of each kind.
DEFAULT_REQUESTS = (*(("preset", name) for name in presets.PRESETS), ("year", "2012"), ("player", "ivo"), ("statistic", "era"))
SUMMARY = "kind string, argument string, description string, columns string, rows long, result string"

log = logging.getLogger("pennant")


def parse_requests(text: str) -> list[tuple[str, str]]:
    """Requests written as ``kind:argument``, one after another with a semicolon between them."""
    return [(kind.strip(), argument.strip()) for kind, _, argument in (r.partition(":") for r in text.split(";") if r.strip())]


def requested(kind: str, argument: str, events: DataFrame, players: DataFrame) -> tuple[str, DataFrame] | None:
    """What a request shows, in words, and its result; None for one that can't be met."""
    if kind == "preset" and argument in presets.PRESETS:
        return presets.PRESETS[argument], presets.run_preset(argument, events, players)
    if kind == "year" and re.fullmatch(r"\s*[+-]?[0-9]+\s*", str(argument)):
        return f"Players of {int(argument)} with the categories they led", presets.lookup_year(players, events, int(argument))
    if kind == "player" and argument is not None:
        return f"Players named like {argument!r} with the categories they led", presets.lookup_player(players, events, argument)
    if kind == "statistic" and argument is not None:
        return f"Leader entries in statistics like {argument!r}", presets.lookup_statistic(events, players, argument)
    return None


def run_report_batch(events: DataFrame, players: DataFrame, root: str,
                     requests: Iterable[tuple[str, str]] = DEFAULT_REQUESTS) -> DataFrame:
    """Run each distinct request and store its whole result; return what ran.

    A request is (kind, argument): a ``preset`` by name, or a lookup by
    ``year``, ``player`` or ``statistic``.  The summary has ``kind, argument,
    description, columns, rows``; the last three are null for a request that
    can't be met or fails, and the others still run.  All results are published
    together as the newest version under ``root``; ``read_result`` reads one.
    """
    spark, summary = events.sparkSession, []
    with publication(spark, root) as target:
        for n, (kind, argument) in enumerate(dict.fromkeys(requests)):
            result = f"results/{n:05d}"
            try:
                found = requested(kind, argument, events, players)
                rows = write_verified(found[1], f"{target}/{result}") if found else None
            except PySparkException as error:
                log.warning("request %s %r failed: %s", kind, argument, error)
                found = None
            summary.append((kind, argument, found[0], ", ".join(found[1].columns), rows, result) if found
                           else (kind, argument, None, None, None, None))
        write_verified(spark.createDataFrame(summary, SUMMARY).coalesce(1), f"{target}/requests")
    return spark.read.parquet(f"{target}/requests").drop("result")


def read_result(spark: SparkSession, root: str, kind: str, argument: str) -> DataFrame:
    """The stored result of one request in the newest batch under ``root``."""
    version = published_path(spark, root)
    row = spark.read.parquet(f"{version}/requests").where(
        F.col("kind").eqNullSafe(F.lit(kind)) & F.col("argument").eqNullSafe(F.lit(argument)) & F.col("result").isNotNull()).first()
    if row is None:
        raise KeyError(f"no result for {kind} {argument!r} in {version}")
    return spark.read.parquet(f"{version}/{row.result}")
