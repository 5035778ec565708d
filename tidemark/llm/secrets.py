"""Find credentials in texts, weak ones only where the parts of a credential stand together.

Parts are identifiers, secrets and endpoints. Well-known forms are reported wherever they occur. Anything that only
looks like a part is a weak candidate: it is reported if parts of the other roles lie in the same scope, a stretch
of text around it.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections import Counter
from itertools import accumulate

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.batches import bound_batches, release_unused

IDENTIFIER, SECRET, ENDPOINT = "identifier", "secret", "endpoint"

# Well-known forms: kind, role, pattern, the group that is measured, and its least length.
KNOWN = (
    (
        "assign",
        SECRET,
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
            re.ASCII | re.IGNORECASE,
        ),
        2,
        12,
    ),
    ("access", IDENTIFIER, re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    ("hex", SECRET, re.compile(r"[0-9a-f]{16,}"), 0, 16),
)

# Weak forms: kind, role and pattern.
WEAK = (
    (
        "user",
        IDENTIFIER,
        re.compile(
            r"""\b(?:user(?:name)?|login|account|client_?id)["']?\x20*[:=]\x20*["']?[\w.@+-]{3,}""",
            re.ASCII | re.IGNORECASE,
        ),
    ),
    ("blob", SECRET, re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_-]{20,}={0,2}(?![A-Za-z0-9+/_=-])")),
    (
        "password",
        SECRET,
        # A value in quotes ends with them, and any other at white space or before the next assignment.
        re.compile(
            r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*"""
            r"""(?:"[^"\n]+(?=")|'[^'\n]+(?=')|["']?(?:(?![,;&]\x20*[\w.-]{1,40}["']?\x20*[:=])[^\s"'<>])+(?<![,;)\]}]))""",
            re.ASCII | re.IGNORECASE,
        ),
    ),
    ("endpoint", ENDPOINT, re.compile(r"\b[a-z][a-z0-9+.-]{1,20}://[^\s/?#\"'<>]+", re.ASCII)),
)
ORDER = {kind: i for i, (kind, *_) in enumerate((*KNOWN, *WEAK))}
WITH_SIGN = {"assign", "user", "password", "endpoint"}  # forms that hold a colon or an equals sign
SCOPE = 300
# The value of an assigned secret that is no plain word: in quotes, or with a digit or a sign inside.
NO_WORD = re.compile(r"""[:=]\x20*(?:["']|[A-Za-z.-]*(?:[0-9]|[^\sA-Za-z.-](?=[^\s.])))""")
# The last line of a wrapped key, which may be short, and the least length of the line before it.
LAST_LINE = re.compile(r"""(?:[ \t]*\r?\n[ \t]*|\\n)[A-Za-z0-9+/_-]+={0,2}(?=[ \t]*(?:[\r\n]|\Z)|[\\"'])""")
WRAPPED = 40
SPANS = "array<struct<kind: string, start: int, end: int>>"


def looks_random(text: str) -> bool:
    """Whether a run of characters mixes digits and both cases and spreads over many characters."""
    if not (re.search(r"[0-9]", text) and re.search(r"[a-z]", text) and re.search(r"[A-Z]", text)):
        return False
    return -sum(n / len(text) * math.log2(n / len(text)) for n in Counter(text).values()) >= 3.5


def joined_lines(text: str, lines: list[tuple]) -> list[tuple]:
    """Random-looking runs (start, end) of one text, with those on neighbouring lines, as of a wrapped key, as one."""
    out = []
    for start, end in lines:
        if end - start >= WRAPPED and (last := LAST_LINE.match(text, end)):
            end = last.end()
        between = text[out[-1][1] : start] if out else "-"
        if start < (out[-1][1] if out else 0) or (not between.strip(" \t\r\n\\") and re.search(r"[\n\\]", between)):
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def find_parts(text: str) -> tuple[list[tuple], list[tuple]]:
    """Known and weak parts of one text, each as (start, end, kind, role)."""
    signed = ":" in text or "=" in text
    known = [
        (found.start(), found.end(), kind, role)
        for kind, role, pattern, group, least in KNOWN
        if signed or kind not in WITH_SIGN
        for found in pattern.finditer(text)
        if found.end(group) - found.start(group) >= least
    ]
    weak = []
    for kind, role, pattern in WEAK:
        if signed or kind not in WITH_SIGN:
            accepts = {"blob": looks_random, "password": NO_WORD.search}.get(kind, bool)
            found = [x.span() for x in pattern.finditer(text) if accepts(x[0])]
            weak += [(*span, kind, role) for span in (joined_lines(text, found) if kind == "blob" else found)]
    return known, weak


def link_parts(known: list[tuple], weak: list[tuple], scope: int) -> list[tuple]:
    """The known parts and those weak ones that complete a credential, by start.

    Each weak part is joined with the parts that at most scope characters separate from it, whatever their lengths.
    An identifier needs a secret there, a secret an identifier, and an endpoint both. A weak part that meets a known
    one is the same thing seen twice and is left out, unless it is a secret that reaches beyond it.
    """

    def reach(parts: list[tuple]) -> tuple[list[int], list[int]]:
        """The starts of the parts in order, and the furthest end up to each."""
        parts = sorted(parts)
        return [part[0] for part in parts], list(accumulate((part[1] for part in parts), max))

    def meets(reached: tuple[list[int], list[int]], start: int, end: int) -> bool:
        """Whether a part starts at end or before and ends at start or after."""
        at = bisect_right(reached[0], end)
        return at > 0 and reached[1][at - 1] >= start

    covered = reach(known)
    fresh = [
        part
        for part in weak
        if not (meets(covered, part[1], part[0]) if part[3] == SECRET else meets(covered, part[0] + 1, part[1] - 1))
    ]
    by_role = {role: reach([x for x in (*known, *fresh) if x[3] == role]) for role in (IDENTIFIER, SECRET)}
    needs = {IDENTIFIER: (SECRET,), SECRET: (IDENTIFIER,), ENDPOINT: (IDENTIFIER, SECRET)}
    linked = [
        part
        for part in fresh
        if all(meets(by_role[role], part[0] - scope, part[1] + scope) for role in needs[part[3]])
    ]
    return sorted((*known, *linked), key=lambda part: (part[0], ORDER[part[2]]))


def credential_spans(text: Column, scope: int = SCOPE) -> Column:
    """Spans of credentials as an array of (kind, start, end), in code points, end exclusive, by start.

    Kinds are assign, access and hex for known forms, and user, blob, password (an
    assigned secret of any length, but no plain word outside quotes) and endpoint for linked weak candidates. A null or empty text has none. A text is searched whole, where it lies: all parts of a scope are in one row.
    """
    bound_batches()

    @F.pandas_udf(SPANS)
    def find(texts: pd.Series) -> pd.Series:
        found = []
        for text in texts:
            parts = link_parts(*find_parts(text or ""), scope)
            found.append([{"kind": kind, "start": start, "end": end} for start, end, kind, _ in parts])
        release_unused()
        return pd.Series(found, dtype=object)

    return find(text)


def masked(text: Column, scope: int = SCOPE, mask: str = "[credential]") -> Column:
    """The text with each credential replaced by the mask; overlapping ones are replaced together. Null for null."""
    bound_batches()

    @F.pandas_udf("string")
    def replace(texts: pd.Series) -> pd.Series:
        out = []
        for text in texts:
            kept, at = [], 0
            for start, end, *_ in link_parts(*find_parts(text or ""), scope):
                if start >= at:
                    kept += [text[at:start], mask]
                at = max(at, end)
            out.append("".join([*kept, text[at:]]) if kept else text)
        release_unused()
        return pd.Series(out, dtype=object)

    return replace(text)


def described(spans: Column) -> Column:
    """kind:start:end of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def document_credentials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document: how many of each known form, a digest of those, and all spans."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    kinds = [kind for kind, *_ in KNOWN]
    found = docs.select("doc_id", credential_spans(F.col("text")).alias("found"))
    base = F.filter("found", lambda x: x["kind"].isin(kinds))

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [count(kind) for kind in kinds]
    return found.select(
        "doc_id", *counts, F.sha2(described(base), 256).alias("base_sha256"), described(F.col("found")).alias("spans")
    )
