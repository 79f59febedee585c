"""Finds passwords, tokens and keys in every version of every file.

A ledger remembers, for each content seen so far, which versions of which rules
have scanned it and what they found.  Equal contents are scanned once however
many paths and versions carry them, and later runs scan only contents or rule
versions that are new.  The ledger keeps places, never the secrets themselves.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F, types as T

from ..session import scratch_path
from ..streaming.store import BatchStore
from .common import fresh, read_table, without


class Rule(NamedTuple):
    """A pattern for one kind of secret; a match counts if its group `value`
    has at least `least` characters.  Raise `version` with every change."""
    kind: str
    pattern: str
    value: int = 0
    least: int = 0
    version: int = 1


RULES = [
    Rule("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----[^-]+-----END [A-Z ]*PRIVATE KEY-----"),
    Rule("url_password", r"://[^/?#:@\x20\x09-\x0D]+:([^/?#@\x20\x09-\x0D]+)@", 1),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
]

#: Parts into which the rows of one content are dealt when findings are joined to them.
PARTS = 16

HIT = T.StructType([T.StructField("rule", T.StringType()), T.StructField("gaps", T.ArrayType(T.IntegerType())),
                    T.StructField("sizes", T.ArrayType(T.IntegerType())), T.StructField("counts", T.ArrayType(T.BooleanType()))])
LEDGER = T.StructType([T.StructField("blob", T.BinaryType()), T.StructField("rules", T.ArrayType(T.StringType())),
                       T.StructField("hits", T.ArrayType(HIT))])


def name_of(rule: Rule) -> str:
    return f"{rule.kind}/{rule.version}"


def address(text: Column) -> Column:
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def hits(text: Column, rule: Rule) -> Column:
    """The matches of a rule: the length of the text before each (from the end
    of the one before), its own length, and whether it counts; NULL for none."""
    pattern = F.lit(rule.pattern)
    sizes = lambda group: F.transform(F.regexp_extract_all(text, pattern, F.lit(group)), F.length)
    found = F.struct(F.lit(name_of(rule)).alias("rule"), F.transform(F.split(text, rule.pattern), F.length).alias("gaps"),
                     sizes(0).alias("sizes"), F.transform(sizes(rule.value), lambda n: n >= rule.least).alias("counts"))
    return F.when(text.rlike(rule.pattern), found)


def scan_unseen(texts: DataFrame, ledger: DataFrame, rules: list[Rule]) -> DataFrame:
    """Ledger rows for the contents and rule versions that the ledger lacks.
    texts: blob and text, contents repeated at will."""
    known = ledger.groupBy("blob").agg(F.flatten(F.collect_set("rules")).alias("known"))
    names = F.array(*[F.lit(name_of(r)) for r in rules])
    due = F.array_except(names, F.coalesce("known", F.array().cast("array<string>")))
    contents = texts.groupBy("blob").agg(F.first("text").alias("text")).join(known, "blob", "left")
    pending = contents.select("blob", "text", due.alias("rules")).where(F.size("rules") > 0)
    scanned = [F.when(F.array_contains("rules", name_of(r)), hits(F.col("text"), r)) for r in rules]
    return pending.select("blob", "rules", F.array_compact(F.array(*scanned)).alias("hits"))


def spans(ledger: DataFrame, rules: list[Rule]) -> DataFrame:
    """The findings of some rules for each blob that has any, in order of
    their start, then of the rules."""
    match = ledger.select("blob", F.inline("hits")).select(
        "blob", "rule", F.posexplode(F.arrays_zip("gaps", "sizes", "counts")).alias("nth", "m"))
    so_far = Window.partitionBy("blob", "rule").orderBy("nth")
    end = F.sum(F.col("m.gaps") + F.coalesce("m.sizes", F.lit(0))).over(so_far)
    placed = match.select("blob", "rule", "m.counts", (end - F.col("m.sizes")).alias("start"), end.alias("end"))
    order = F.array_position(F.array(*[F.lit(name_of(r)) for r in rules]), F.col("rule"))
    listed = F.sort_array(F.collect_list(F.struct("start", order.alias("nth"), F.split_part("rule", F.lit("/"), F.lit(1)).alias("kind"), "end")))
    return placed.where(F.col("counts") & (order > 0)).groupBy("blob").agg(
        F.transform(listed, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))).alias("findings"))


def scan_versions(files: DataFrame, ledger: BatchStore, text: str = "text", rules: list[Rule] = RULES) -> DataFrame:
    """files with `findings`: kind, start and end (in characters, end exclusive)
    of every secret, in order.

    files: a row for each version of each path, with its whole text; repeated
    rows each get their findings.  Null and empty texts have none.  What is new
    is added to the ledger first, as one commit.  A column of files named
    findings is replaced.
    """
    blob, part = fresh(files, "blob"), fresh(files, "part")
    content = F.col(f"`{text}`")
    batch = max(ledger.committed(), default=-1) + 1
    unseen = scan_unseen(files.select(address(content).alias("blob"), F.coalesce(content, F.lit("")).alias("text")),
                         ledger.read("blobs", LEDGER), rules)
    ledger.write(unseen, "blobs", batch)
    ledger.commit(batch)

    found = spans(ledger.read("blobs", LEDGER), rules).select(
        F.col("blob").alias(blob), F.col("findings").alias("_findings"), F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))).alias(part))
    keep = without(files, ["findings"])
    others = [F.col(f"`{c}`") for c in keep if c != text]
    dealt = files.withColumns({blob: address(content), part: F.pmod(F.hash(*others, F.lit(0)), F.lit(PARTS))})
    none = F.array().cast("array<struct<kind: string, start: bigint, end: bigint>>")
    return dealt.join(found, [blob, part], "left").select(
        *[F.col(f"`{c}`") for c in keep], F.coalesce("_findings", none).alias("findings"))


def document_secrets(spark: SparkSession, sf_dir: str, root: str | None = None) -> DataFrame:
    """How many secrets each document holds, and where.  Given a `root` folder,
    its ledger is carried on from run to run."""
    ledger = BatchStore(spark, root or scratch_path(spark, "secret-ledger"))
    found = scan_versions(read_table(spark, sf_dir, "documents").select("doc_id", "text"), ledger).drop("text")
    places = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("findings", lambda s: s["kind"].isin("assign", "access", "hex"))
    count = lambda kind: F.size(F.filter("findings", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(places(base), 256).alias("base_sha256"), places(F.col("findings")).alias("spans"))
