"""How much the sources of each language differ in their words.

Counting needs one shuffle of a row per source and term. These rows hold a
digest of fixed width in place of the term, so that their size doesn't depend on
how long terms are. Texts come back late: only the terms of the report are looked
up. Two terms may share a digest. Tasks therefore write down each term once beside
its digest; a digest whose smallest and largest term differ stands for several
terms. Those terms get new digests, and the documents are counted again.

Sources are compared in blocks of terms. A block holds one row per source and one
column per term, and adds up the differences of all pairs of sources.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from schoolpulse.llm.texts import LOWER, joined, runs, slices, utf8
from schoolpulse.operators.components import cut_lineage

#: Bytes that separate terms: all ASCII characters but letters.
SEPARATORS = bytes(b for b in range(128) if not chr(b).isalpha())
#: Terms that a task remembers, to write down each of them once.
REMEMBERED = 1 << 18
#: Rows of one block of terms, and shares held at once while its sources are compared.
BLOCK_ROWS, BLOCK_SHARES = 1 << 19, 1 << 21
#: Shares are counted in parts of this whole.
WHOLE = 1_000_000_000


def term_digests(terms: list[bytes], shared: frozenset[int], bits: int = 64) -> np.ndarray:
    """A signed 64-bit digest of each term.

    Terms whose digest is in ``shared`` get one with another seed, until it
    isn't. Only ``bits`` bits of the first digest are used.
    """
    found = np.fromiter(map(xxhash.xxh3_64_intdigest, terms), np.uint64, len(terms)) >> np.uint64(64 - bits)
    found = found.view(np.int64)
    for i in np.flatnonzero(np.isin(found, list(shared))).tolist() if shared else ():
        seed = 0
        while int(found[i]) in shared:
            seed += 1
            found[i] = np.frombuffer(xxhash.xxh3_64_digest(terms[i], seed), np.int64)[0]
    return found


def _count_terms(docs: DataFrame, shared: frozenset[int], bits: int) -> DataFrame:
    """Occurrences ``n`` and documents of each source and digest, in parts; rows with a ``term`` say what a digest is."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, seen = ["lang", "source", "digest", "n", "docs", "term"], set()
        for batch in slices(batches, "text", 1 << 24):
            groups = {}
            pairs = zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist())
            group = np.array([groups.setdefault(pair, len(groups)) for pair in pairs])
            data, starts = joined(utf8(batch.column("text")))
            found = runs(data.translate(LOWER), starts, SEPARATORS)
            terms = found.values.dictionary.to_pylist()
            if not terms:
                continue
            digests = term_digests(terms, shared, bits)
            per_doc, n = np.unique(found.texts * len(terms) + found.values.indices.to_numpy(), return_counts=True)
            doc, term = np.divmod(per_doc, len(terms))
            keys, at, in_docs = np.unique(group[doc] * len(terms) + term, return_inverse=True, return_counts=True)
            group, term = np.divmod(keys, len(terms))
            lang, source = (pa.array(x).take(pa.array(group)) for x in zip(*groups))
            n = np.bincount(at, n).astype(np.int64)
            yield pa.record_batch([lang, source, pa.array(digests[term]), pa.array(n), pa.array(in_docs),
                                   pa.nulls(len(keys), pa.binary())], names=names)
            new = [i for i, text in enumerate(terms) if text not in seen]
            if len(seen) > REMEMBERED:
                seen.clear()
            seen.update(terms[i] for i in new)
            empty = [pa.nulls(len(new), kind) for kind in (pa.string(), pa.string(), pa.int64(), pa.int64())]
            yield pa.record_batch([*empty[:2], pa.array(digests[new]), *empty[2:],
                                   pa.array([terms[i] for i in new], pa.binary())], names=names)

    return docs.mapInArrow(count, "lang string, source string, digest long, n long, docs long, term binary")


def _terms_by_digest(docs: DataFrame, bits: int) -> tuple[DataFrame, DataFrame]:
    """Counts by digest, and the one term that each digest stands for."""
    shared = frozenset()
    while True:
        parts = cut_lineage(_count_terms(docs, shared, bits), "terms")
        terms = cut_lineage(parts.where(F.col("term").isNotNull()).groupBy("digest").agg(
            F.min("term").alias("term"), F.max("term").alias("last")), "terms")
        clashes = terms.where(F.col("term") != F.col("last")).select("digest").collect()
        if not clashes:
            return parts.where(F.col("term").isNull()), terms.select("digest", F.col("term").cast("string").alias("term"))
        shared |= {row["digest"] for row in clashes}


def _share(n: str, total: str) -> Column:
    """The share of ``n`` occurrences among all, each kept term counted once more; null if there is no term."""
    return F.expr(f"CASE WHEN terms > 0 THEN 1 + CAST({WHOLE} AS DECIMAL(10, 0)) * CAST({n} + 1 AS DECIMAL(19, 0)) "
                  f"div ({total} + terms) END")


def _compare(shares: pa.Table, sources: pa.Table) -> pa.Table:
    """Differences between all sources of a language, added up over one block of terms."""
    names = sources.column("source").combine_chunks()
    base = sources.column("base").fill_null(1).to_numpy()
    source = pc.index_in(shares.column("source"), names).to_numpy()
    share = shares.column("share").to_numpy()
    digests, term = np.unique(shares.column("digest").to_numpy(), return_inverse=True)
    order = np.argsort(term)
    source, share, term = source[order], share[order], term[order]
    sums, width = np.zeros((len(names), len(names)), np.int64), BLOCK_SHARES // len(names) + 1
    for start in range(0, len(digests), width):
        part = slice(*np.searchsorted(term, [start, start + width]))
        grid = np.repeat(base[:, None], min(width, len(digests) - start), axis=1)
        grid[source[part], term[part] - start] = share[part]
        for i, row in enumerate(grid):
            sums[i] += ((row - grid) ** 2 // grid).sum(axis=1)
    one, other = np.nonzero(~np.eye(len(names), dtype=bool))
    return pa.table({"lang": pa.repeat(sources.column("lang")[0], len(one)), "source": names.take(pa.array(one)),
                     "item": names.take(pa.array(other)), "value": sums[one, other]})


def divergence(docs: DataFrame, min_docs: int = 3, per_source: int = 200, digest_bits: int = 64) -> DataFrame:
    """Compare the sources of each language, and find the terms that set each source apart.

    Terms are runs of letters and other non-ASCII characters, and A-Z count as
    lower case. Each language keeps the terms that at least ``min_docs`` of its
    documents have. The share of a term in a source is counted in billionths,
    with one occurrence more for every kept term, so that no share is zero. Two
    shares ``p`` and ``q`` differ by ``(p - q)² / q``, rounded down.

    Returns ``lang, source, part, item, value, rank``. Part ``pair`` has a row for
    each other source of the language, with the sum of the differences from it
    over all kept terms. Part ``term`` has the ``per_source`` terms whose share in the
    source is most above their share in the language. Equal values are ranked by
    the item's bytes.

    Null languages, sources and texts count as empty ones. Each row of ``docs``
    is a document, repeated rows too. Sources without terms are compared like
    others, and a language without kept terms has differences of zero.
    ``digest_bits`` shortens digests, so that tests can make them clash.
    """
    docs = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    parts, terms = _terms_by_digest(docs, digest_bits)
    counts = parts.groupBy("lang", "source", "digest").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    all_sources = Window.partitionBy("lang", "digest")
    counts = counts.select("*", F.sum("n").over(all_sources).alias("lang_n"),
                           F.sum("docs").over(all_sources).alias("lang_docs"),
                           (F.min("source").over(all_sources) == F.col("source")).cast("long").alias("first"))
    counts = cut_lineage(counts.where(F.col("lang_docs") >= min_docs).drop("docs", "lang_docs"), "terms")

    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.sum("first").alias("terms"))
    of_lang = totals.groupBy("lang").agg(F.sum("total").alias("lang_total"), F.sum("terms").alias("terms"))
    sources = docs.select("lang", "source").distinct().join(totals.drop("terms"), ["lang", "source"], "left").join(
        of_lang, "lang", "left").na.fill(0, ["total", "terms"])
    sources = cut_lineage(sources.withColumn("zero", F.lit(0)).withColumn("base", _share("zero", "total")), "terms")
    shares = counts.join(sources, ["lang", "source"]).select(
        "lang", "source", "digest", _share("n", "total").alias("share"), _share("lang_n", "lang_total").alias("usual"))

    blocks = counts.count() // BLOCK_ROWS + 1
    in_blocks = shares.withColumn("block", F.pmod("digest", F.lit(blocks))).groupBy("lang", "block")
    everywhere = sources.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<long>")))
    pairs = in_blocks.cogroup(everywhere.groupBy("lang", "block")).applyInArrow(
        _compare, "lang string, source string, item string, value long")
    pairs = pairs.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))

    above = shares.where(F.col("share") > F.col("usual")).withColumn("value", F.expr(
        "(share - usual) * (share - usual) div usual"))
    by_source = Window.partitionBy("lang", "source")
    top = above.withColumn("rank", F.row_number().over(by_source.orderBy(F.desc("value"), "digest")))
    least = top.where(F.col("rank") <= per_source).groupBy("lang", "source").agg(F.min("value").alias("least"))
    telling = above.join(least, ["lang", "source"]).where(F.col("value") >= F.col("least")).join(terms, "digest")
    rank = F.row_number().over(by_source.orderBy(F.desc("value"), "item"))
    telling = telling.withColumnRenamed("term", "item").withColumn("rank", rank).where(F.col("rank") <= per_source)

    columns = ["lang", "source", "part", "item", "value", "rank"]
    return pairs.withColumn("part", F.lit("pair")).withColumn("rank", rank).select(columns).union(
        telling.withColumn("part", F.lit("term")).select(columns))
