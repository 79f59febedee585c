"""URL filters: all glob rules run over each address at once.

The rules become one automaton whose states are bits of a few machine words
(Shift-And).  One step per character moves every rule on every address of a
batch; wildcards are states that may stay where they are.

In a rule `**` stands for any characters, `*` for any but `/`, `?` for one
character but `/`; all others stand for themselves.
"""

from __future__ import annotations

import re
import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from .common import add_from_text, fresh, raw_texts, read_table

#: Host, path prefix and verdict; each also holds for subdomains of its host.
SITE_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]
#: Addresses to block where no site rule fits: link farms, shops for pills and the like.
SPAM_GLOBS = ["**spam**", "**casino**", "**cheap-pills**", "**viagra**", "*.xxx/**", "*porn*/**", "**/wp-login**"]


class GlobAutomaton:
    """Finds which of many glob patterns match a whole text."""

    def __init__(self, globs: list[str]):
        tokens = [re.findall(rb"\*\*|.", g.encode(), re.S) for g in globs]
        steps = [[t for t in ts if t not in (b"*", b"**")] for ts in tokens]
        begins = np.cumsum([0, *(len(s) + 1 for s in steps)])
        n = -(-int(begins[-1]) // 64)
        enter, stay = np.zeros((256, n * 64), bool), np.zeros((256, n * 64), bool)
        for state, ts in zip(begins.tolist(), tokens):
            for t in ts:
                if t == b"**":
                    stay[:, state] = True
                elif t == b"*":
                    stay[np.arange(256) != ord("/"), state] = True
                else:
                    state += 1
                    enter[np.arange(256) != ord("/") if t == b"?" else ord(t), state] = True
        pack = lambda bits: np.packbits(bits, axis=-1, bitorder="little").view("<u8")
        self.enter, self.stay = pack(enter), pack(stay)
        self.initial = pack(np.isin(np.arange(n * 64), begins[:-1]))
        self.accept = begins[1:] - 1

    def match(self, texts: list[bytes]) -> np.ndarray:
        """A row for each text, a column for each pattern."""
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        order = np.argsort(-sizes, kind="stable")
        data = np.frombuffer(b"".join(texts) + b"\0", np.uint8)
        begins = (np.cumsum(sizes) - sizes)[order]
        active = np.searchsorted(-sizes[order], -np.arange(1, sizes.max(initial=0) + 1), "right")
        states = np.tile(self.initial, (len(texts), 1))
        for i, n in enumerate(active.tolist()):  # the longest n texts have a character here
            char, now = data[begins[:n] + i], states[:n]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            states[:n] = (moved & self.enter[char]) | (now & self.stay[char])
        bits = np.unpackbits(states.view(np.uint8), axis=-1, bitorder="little")
        result = np.empty((len(texts), len(self.accept)), bool)
        result[order] = bits[:, self.accept]
        return result


def match_globs(df: DataFrame, column: str, globs: list[str], matched: str = "matched") -> DataFrame:
    """df with the positions (from 0) of all globs that match the whole value.

    Null counts as the empty text.  A column named `matched` is replaced.
    """
    def start():
        automaton = GlobAutomaton(globs)

        def work(rows: pa.RecordBatch) -> list[pa.Array]:
            hits = automaton.match(raw_texts(rows.column(column)))
            ends = np.append(0, np.cumsum(hits.sum(1)))
            return [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.nonzero(hits)[1], pa.int32()))]
        return work

    return add_from_text(df, column, [T.StructField(matched, T.ArrayType(T.IntegerType()))], start)


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A to Z lower-cased) and path; both empty without `://`."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, i), F.lit("")) for i in (1, 2))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def filter_urls(df: DataFrame, rules: list[tuple[str, str, str]], blocked: list[str], url: str = "url") -> DataFrame:
    """df with `host`, `path`, the `rule` that decides and the `verdict`.

    Of the site rules that fit, the longest decides.  Where none fits, `rule`
    is null and the address is blocked if a glob of `blocked` matches its host
    and path, else allowed; so are null urls and those without `://`.
    Columns of df with these names are replaced.
    """
    rules = sorted(rules, key=lambda r: -len(r[0] + r[1]))
    for host, path, _ in rules:
        if "*" in host + path or "?" in host + path:
            raise ValueError(f"{host}{path}: site rules are plain prefixes")
    host, path = url_parts(F.col(f"`{url}`"))
    df = df.withColumns({"host": host, "path": path})
    address, matched = fresh(df, "address"), fresh(df, "matched")
    # The dot in front lets one glob fit a host and all its subdomains.
    df = df.withColumn(address, F.concat(F.lit("."), "host", "path"))
    df = match_globs(df, address, [f"*.{h}{p}**" for h, p, _ in rules] + blocked, matched)
    best = F.coalesce(F.array_min(matched), F.lit(len(rules) + len(blocked))) + 1
    pick = lambda values: F.get(F.array(*[F.lit(v) for v in values]), best - 1)
    return df.withColumns({
        "rule": pick([h + p for h, p, _ in rules] + [None] * len(blocked)).cast("string"),
        "verdict": F.coalesce(pick([v for *_, v in rules] + ["block"] * len(blocked)), F.lit("allow")),
    }).drop(address, matched)


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which crawled pages may be used, judged by their address."""
    pages = read_table(spark, sf_dir, "pages").select("page_id", "url")
    return filter_urls(pages, SITE_RULES, SPAM_GLOBS).drop("url")
