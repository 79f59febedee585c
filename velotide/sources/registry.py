"""Config-driven ingestion: each feed's registry row names its document
transform, its renames, its epoch-second columns and its target table.

The transforms are plain DataFrame -> DataFrame functions registered by name,
so a new document shape plugs in by registering a function, without changing
any job.  Feeds are grouped by identical config and each group is planned
once; the groups are unioned, so one Spark job loads every feed.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velotide.schemas import OBSERVATION_SCHEMA
from velotide.sources import documents

Transform = Callable[[DataFrame], DataFrame]

_TRANSFORMS: dict[str, Transform] = {}


def register_transform(name: str, fn: Transform) -> None:
    """Make `fn` (parsed documents -> flattened bike rows) available by name."""
    _TRANSFORMS[name] = fn


def transform(name: str) -> Transform:
    try:
        return _TRANSFORMS[name]
    except KeyError:
        raise KeyError(f"no document transform registered as {name!r}") from None


def transform_names() -> list[str]:
    return sorted(_TRANSFORMS)


# The GBFS free_bike_status document: one row per element of data.bikes.
register_transform("free_bike_status", documents.flatten)


@dataclass(frozen=True)
class FeedConfig:
    """How one group of feeds is loaded."""
    parser: str
    name_mapping: tuple[tuple[str, str], ...]
    timestamp_conversion: tuple[str, ...]
    target_table: str
    post_load_step: str | None


def feed_configs(registry: DataFrame) -> dict[FeedConfig, list[str]]:
    """Feeds grouped by identical config.  The registry holds one small row
    per feed, so it is read to the driver to plan the load."""
    groups: dict[FeedConfig, list[str]] = {}
    for r in registry.select("feed_id", "parser", "name_mapping", "timestamp_conversion",
                             "target_table", "post_load_step").collect():
        cfg = FeedConfig(
            parser=r["parser"],
            name_mapping=tuple((m["source"], m["target"]) for m in (r["name_mapping"] or [])),
            timestamp_conversion=tuple(r["timestamp_conversion"] or []),
            target_table=r["target_table"],
            post_load_step=r["post_load_step"] or None)
        groups.setdefault(cfg, []).append(r["feed_id"])
    return groups


def rename(df: DataFrame, mapping) -> DataFrame:
    """Rename columns by (source, target) pairs; sources that are absent are ignored."""
    present = {s: t for s, t in mapping if s in df.columns}
    return df.withColumnsRenamed(present) if present else df


def epochs_to_timestamps(df: DataFrame, columns) -> DataFrame:
    """Turn the listed epoch-second columns (named after renaming) into timestamps."""
    conv = {c: F.timestamp_seconds(F.col(f"`{c}`")) for c in columns if c in df.columns}
    return df.withColumns(conv) if conv else df


# Text columns a feed may omit per bike, and what an omitted value becomes.
TEXT_DEFAULTS = {"rental_uri_android": "", "rental_uri_ios": ""}


def conform(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Select the observation table's columns by name, with its types:
    coordinates narrow to 32-bit floats, omitted rental links become ''.
    Columns named in `keep` are carried in front unchanged."""
    cols = [F.col(c) for c in (keep or [])]
    for f in OBSERVATION_SCHEMA:
        if f.name in df.columns:
            c = F.col(f"`{f.name}`").cast(f.dataType)
        else:
            c = F.lit(None).cast(f.dataType)
        if f.name in TEXT_DEFAULTS:
            c = F.coalesce(c, F.lit(TEXT_DEFAULTS[f.name]))
        cols.append(c.alias(f.name))
    return df.select(*cols)


def observations(parsed: DataFrame, accepted: DataFrame,
                 configs: dict[FeedConfig, list[str]]) -> DataFrame:
    """Observation rows of accepted documents, each feed loaded by its config.

    `accepted` has one row per accepted document (doc_id).
    """
    keep = parsed.join(accepted.select("doc_id"), "doc_id", "left_semi")
    parts = []
    for cfg, feeds in configs.items():
        rows = transform(cfg.parser)(keep.where(F.col("feed_id").isin(feeds)))
        rows = rename(rows, cfg.name_mapping)
        rows = epochs_to_timestamps(rows, cfg.timestamp_conversion)
        parts.append(conform(rows))
    if not parts:
        return conform(documents.flatten(keep.limit(0)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
