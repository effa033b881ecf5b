"""Personal identifiers: fixed patterns, and further ones learned from their contexts.

E-mail addresses, IP addresses, card numbers and phone numbers are found by
their form. They are also the seeds of a bootstrap, together with long
hexadecimal values that a label assigns, the usual form of credentials. What
stands before a seed is a lexical pattern: its label, as in ``token = "``, or
else the two words before it. A pattern that mostly precedes known identifiers
is trusted, and what trusted patterns precede is believed in turn. Spark scores
this graph of patterns and instances in a few passes; identifiers of unseen
form that trusted patterns introduce are added to the result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.storage import store

#: Kinds in the order in which results list them; "context" marks what the patterns discovered.
KINDS = ("email", "ip", "card", "phone", "context")
_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: A token with a digit, at most 40 characters on each side of it.
_TOKEN = re.compile(r"[0-9]\S{0,40}")
_TRIM = "\"'.,;:!?()[]{}<>|*#$%&"
#: A label that assigns what follows it, before a value and at the start of a token that holds both.
_LABEL = re.compile(r"""([^\W\d_][\w-]*)["']?\s*[=:]\s*["']?$""")
_ASSIGNED = re.compile(r"""[^\W\d_][\w-]*["']?[=:]["']?(?!/)""")
#: Credentials: hexadecimal values of 128, 160 or 256 bits.
_CREDENTIAL = re.compile(r"(?=.*[0-9])(?=.*[A-Fa-f])(?:[0-9A-Fa-f]{32}|[0-9A-Fa-f]{40}|[0-9A-Fa-f]{64})")
#: Labels of published digests, whose values have the same form as credentials.
_DIGESTS = frozenset(["checksum", "commit", "digest", "etag", "hash", "md5", "revision", "sha1", "sha256"])

SPAN_SCHEMA = "doc_id long, spans array<struct<kind:string,start:int,end:int,pattern:string,instance:string>>"


def luhn(digits: str) -> bool:
    """The check-digit rule of payment cards."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def identifiers(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of identifiers by form, in the order of ``KINDS`` and then of the text.

    Per kind these are the leftmost matches that do not overlap; a match that
    fails its check (address parts up to 255, 16 to 19 card digits that satisfy
    ``luhn``, 8 to 15 phone digits) is dropped.
    """
    found, stop = [], 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > stop and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            stop = domain.end()
            found.append(("email", start, stop))
        at = text.find("@", max(at + 1, stop))
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m.group().split(".")):
            found.append(("ip", m.start(), m.end()))
    for m in _CARD.finditer(text):
        digits = re.sub("[ -]", "", m.group())
        if 16 <= len(digits) <= 19 and luhn(digits):
            found.append(("card", m.start(), m.end()))
    for m in _PHONE.finditer(text):
        if 8 <= sum(map(str.isdigit, m.group())) <= 15:
            found.append(("phone", m.start(), m.end()))
    return found


def candidates(text: str, taken: list[tuple[str, int, int]]) -> Iterator[tuple[int, int]]:
    """Spans of other tokens that could be identifiers: 6 to 80 characters, four digits or more."""
    taken, stop, i = sorted((a, b) for _, a, b in taken), 0, 0
    for m in _TOKEN.finditer(text):
        if m.start() < stop:
            continue
        start, stop = m.span()
        while start and m.start() - start < 40 and not text[start - 1].isspace():
            start -= 1
        start += len(text[start:stop]) - len(text[start:stop].lstrip(_TRIM))
        label = _ASSIGNED.match(text, start, stop)
        start = label.end() if label else start
        token = text[start:stop]
        start += len(token) - len(token.lstrip(_TRIM))
        end = start + len(token.strip(_TRIM))
        while i < len(taken) and taken[i][1] <= start:
            i += 1
        free = i == len(taken) or taken[i][0] >= end
        if free and end - start >= 6 and sum(map(str.isdigit, text[start:end])) >= 4:
            yield start, end


def context(text: str, start: int) -> str:
    """The pattern before a value: the label that assigns it and ``=``, or else the two words before it."""
    before = text[max(0, start - 60) : start].lower()
    label = _LABEL.search(before)
    return f"{label[1]} =" if label else " ".join(before.split()[-2:])


def is_credential(pattern: str, value: str) -> bool:
    """Whether a label other than that of a digest assigns a value in the form of a credential."""
    return pattern.endswith(" =") and pattern[:-2] not in _DIGESTS and _CREDENTIAL.fullmatch(value) is not None


def mentions(docs: DataFrame) -> DataFrame:
    """Per document its identifiers and other candidates, each with the pattern before it.

    Candidates have the kind null, or "credential" if they are seeds as well.
    """

    def find(batches: Iterator) -> Iterator:
        import pyarrow as pa

        def row(text: str, kind: str | None, start: int, end: int) -> dict:
            pattern, value = context(text, start), text[start:end]
            if kind is None and is_credential(pattern, value):
                kind = "credential"
            return {"kind": kind, "start": start, "end": end, "pattern": pattern, "instance": value}

        names = ("kind", "start", "end", "pattern", "instance")
        kinds = (pa.string(), pa.int32(), pa.int32(), pa.string(), pa.string())
        spans_type = pa.list_(pa.struct(list(zip(names, kinds))))
        for batch in batches:
            out = []
            for value in batch.column(1):
                text = value.as_py() or ""
                found = identifiers(text)
                more = [(None, a, b) for a, b in candidates(text, found)]
                out.append([row(text, *span) for span in [*found, *more]])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(out, spans_type)], names=["doc_id", "spans"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(find, SPAN_SCHEMA)


def trusted_patterns(found: DataFrame, rounds: int = 3, min_seeds: int = 3, trust: float = 0.8) -> DataFrame:
    """Patterns whose instances are believed to be identifiers at least to the degree ``trust``.

    ``found`` has pattern, instance and kind. A seed's belief is 1. In each
    round a pattern's trust is the mean belief of its distinct instances (one
    disbelieved instance is added, so rare patterns need more support), and an
    instance's belief is the trust of its best pattern. Patterns need
    ``min_seeds`` distinct seeds.
    """
    edges = store(
        found.where("pattern != ''").groupBy("pattern", "instance").agg(F.max(F.col("kind").isNotNull()).alias("seed")),
        "pattern-edges",
    )
    belief = edges.withColumn("belief", F.col("seed").cast("double"))
    for i in range(rounds):
        scores = belief.groupBy("pattern").agg(
            (F.sum("belief") / (F.count("*") + 1)).alias("trust"), F.sum(F.col("seed").cast("long")).alias("seeds")
        )
        scores = store(scores.where(F.col("seeds") >= min_seeds), "pattern-trust")
        if i + 1 < rounds:
            best = edges.join(scores, "pattern").groupBy("instance").agg(F.max("trust").alias("best"))
            learned = F.when(F.col("seed"), 1.0).otherwise(F.coalesce("best", F.lit(0.0)))
            belief = edges.join(store(best, "instance-belief"), "instance", "left").withColumn("belief", learned)
    return scores.where(F.col("trust") >= trust).select("pattern")


def find_identifiers(docs: DataFrame, rounds: int = 3, min_seeds: int = 3, trust: float = 0.8) -> DataFrame:
    """(doc_id, spans): every identifier of each document as (kind, start, end) in code points.

    Spans are in the order of ``KINDS`` and then of the text; null and empty
    texts have none. ``docs`` has one row per ``doc_id``; further rows with the
    same id each get their own spans and all that patterns discovered for it.
    """
    found = store(mentions(docs), "mentions")
    flat = found.select("doc_id", F.inline("spans"))
    trusted = trusted_patterns(flat, rounds, min_seeds, trust)
    discovered = (
        flat.where("kind is null or kind = 'credential'")
        .join(trusted, "pattern")
        .select("doc_id", F.struct(F.lit("context").alias("kind"), "start", "end").alias("span"))
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_set("span")).alias("more"))
    )
    known = F.transform(
        F.filter("spans", lambda s: s.kind.isin(*KINDS)),
        lambda s: F.struct(s.kind.alias("kind"), s.start.alias("start"), s.end.alias("end")),
    )
    both = found.select("doc_id", known.alias("known")).join(store(discovered, "discovered"), "doc_id", "left")
    return both.select("doc_id", F.when(F.col("more").isNull(), F.col("known")).otherwise(F.concat("known", "more")).alias("spans"))


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def identifier_counts(found: DataFrame) -> DataFrame:
    """Per document: identifiers of each fixed kind, a digest of them, and all spans as text."""
    fixed = F.filter("spans", lambda s: s.kind != "context")

    def of(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    digest = F.sha2(span_text(fixed).cast("binary"), 256).alias("base_sha256")
    kinds = [kind for kind in KINDS if kind != "context"]
    return found.select("doc_id", *map(of, kinds), digest, span_text(F.col("spans")).alias("spans"), of("context"))
