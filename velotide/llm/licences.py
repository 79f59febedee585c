"""Finds licences by the digest of their canonical text.

Case, punctuation, list marks, copyright lines and spelling variants do not change what a
licence says, so they are normalised away; what is left is hashed and joined
with the digests of known licences.  Whole documents, their paragraphs and
single lines are looked up alike: a document can be a licence or carry a notice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from .common import fresh, let, read_table, text_hashes
from .licence_texts import LICENCE_TEXTS

#: What follows "copyright" and "(c)" where a line of the terms starts with them.
TERMS = (r"\s*[,;.)\"”-]|\s+(?:and|are|disclaimer|doctrines|holder|if|including|interest|laws?|licen[cs]e|notice|on|or|owner|permission"
         r"|resulting|statement|the\s+(?:software|library)|treaty)")
ITEM = r"\s+(?:representations|the|under|you)\b(?![^\n]*\b\d{4}\b)"
#: Pattern and replacement, applied to lower-case text in this order.
RULES = [
    (r"(?m)^[^\p{L}\n(©]*(?:copyright\b(?!" + TERMS + r")|\(c\)(?!" + ITEM + r")|©)[^\n]*$", ""),
    (r"(?m)^[^\p{L}\p{N}\n(]*\(?(?:\d{1,2}(?:\.\d{1,2})*|[a-z]|[ivx]{2,4})[.)][ \t]+", ""),
    (r"\((?:\d{1,2}|[a-z]|[ivx]{2,4})\)(?=\s)", " "),
    (r"\b(?:51 franklin|59 temple|675 mass)\b[\s\S]{0,80}?\busa\b", ""),
    (r"\bneither\s+the\s+name\s+of\b[\s\S]{1,150}?\bnor\s+the\s+names\b", "neither the name of the copyright holder nor the names"),
    (r"\ball rights reserved\b\.?", ""),
    (r"https?://(?:www\.)?", ""),
    (r"&", " and "),
    (r"\b(sub)?-?licen[cs]e", "$1license"),
    (r"\bnon-infringement", "noninfringement"),
    (r"\b(favo|behavio|hono)ur", "$1r"),
    (r"(organi|authori|recogni)s(e|ation)", "$1z$2"),
    (r"[^\p{L}\p{N}\n]+", " "),
]


def canonical_lines(text: Column) -> Column:
    """The lines of a text, also empty ones, with all that does not matter normalised away."""
    text = F.lower(text)
    for pattern, new in RULES:
        text = F.regexp_replace(text, pattern, new)
    return F.transform(F.split(text, "\n"), lambda line: F.trim(line))


def joined(lines: Column) -> Column:
    return F.array_join(F.filter(lines, lambda line: line != ""), " ")


def units(lines: Column) -> Column:
    """Digests of the whole text, and of each paragraph and line."""
    whole = F.struct(F.lit(True).alias("whole"), F.md5(joined(lines)).alias("digest"))
    paragraphs = F.transform(F.split(F.array_join(lines, "\n"), "\n\n+"), lambda x: F.trim(F.translate(x, "\n", " ")))
    parts = F.filter(F.array_distinct(F.concat(lines, paragraphs)), lambda x: x != "")
    single = F.transform(parts, lambda x: F.struct(F.lit(False).alias("whole"), F.md5(x).alias("digest")))
    return F.concat(F.array(whole), single)


def scan_licences(df: DataFrame, text: str = "text", known: list[tuple[str, str]] = LICENCE_TEXTS) -> DataFrame:
    """df with `licence`, the name of the licence that the whole text is, and
    `notices`, the sorted names that single lines or paragraphs state.

    licence is null and notices empty where nothing matches, as for null and
    empty texts.  Columns of df with these names are replaced.
    """
    k1, k2 = fresh(df, "k1"), fresh(df, "k2")
    first, second = text_hashes(F.col(f"`{text}`"))
    columns = [c for c in df.columns if c.lower() not in ("licence", "notices")]
    keyed = df.select(*columns, first.alias(k1), second.alias(k2))
    # The list of known texts is part of the library, and so bounded.
    names = df.sparkSession.createDataFrame(known, "name string, body string")
    names = names.select("name", F.md5(let(canonical_lines(F.col("body")), joined)).alias("digest")).distinct()
    digests = let(canonical_lines(F.coalesce(F.col(f"`{text}`"), F.lit(""))), units)
    found = (keyed.select(k1, k2, F.explode_outer(digests).alias("unit")).select(k1, k2, "unit.*")
             .join(F.broadcast(names), "digest").groupBy(k1, k2)
             .agg(F.min(F.when(F.col("whole"), F.col("name"))).alias("licence"),
                  F.sort_array(F.collect_set(F.when(~F.col("whole"), F.col("name")))).alias("notices")))
    return keyed.join(found, [k1, k2], "left").select(
        *columns, "licence", F.coalesce("notices", F.array().cast("array<string>")).alias("notices"))


def document_licences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents are a licence or state one."""
    return scan_licences(read_table(spark, sf_dir, "documents").select("doc_id", "text")).drop("text")
