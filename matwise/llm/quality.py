"""Quality rules on documents and on the hosts they come from.

Every document is measured against fixed rules. Hosts differ in size, so a
host's share of failing documents is shrunk towards the shares of all hosts: a beta
prior is fitted to them, and the host's own counts update it. A host whose
shrunk share reaches a limit for any rule loses all its documents; one with few
documents is judged mostly by what hosts are like in general.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matwise.llm.storage import share, written
from matwise.llm.words import filled, slices

WINDOW_WORDS = 8
LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30
#: A host goes if the shrunk share of its documents that fail one rule reaches this.
HOST_LIMIT = 0.5
#: Names of rejected hosts up to this size are sent to every task.
LISTED_BYTES = 8 << 20
#: Where there are more, the documents of one host are joined in this many parts.
HOST_PARTS = 64

MEASURES = "struct<n_words: bigint, word_chars: bigint, n_symbols: bigint, n_dup_lines: bigint, n_repeat_words: bigint>"
_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))


def _repeated(rows: np.ndarray, values: np.ndarray) -> np.ndarray:
    """For each value, whether its row holds it more than once."""
    _, which, counts = np.unique(rows * (int(values.max(initial=0)) + 1) + values, return_inverse=True, return_counts=True)
    return counts[which] > 1


def _measure(texts: pa.Array) -> pa.StructArray:
    n = len(texts)
    bounds = np.concatenate([[0], np.cumsum(pc.binary_length(texts).to_numpy().astype(np.int64))])
    data = np.frombuffer(b"".join(texts.cast(pa.binary()).to_pylist()), np.uint8)
    per_text = lambda marks: np.diff(np.concatenate([[0], np.cumsum(marks)])[bounds])
    space = _SPACE[data]
    chars = per_text(~space & (data & 0xC0 != 0x80))

    words = pc.ascii_split_whitespace(texts)
    owner = np.repeat(np.arange(n), np.diff(words.offsets.to_numpy()))
    coded = words.flatten().dictionary_encode()
    codes, real = coded.indices.to_numpy().astype(np.int64), pc.greater(pc.binary_length(words.flatten()), 0).to_numpy(zero_copy_only=False)
    owner, codes = owner[real], codes[real]
    n_words = np.bincount(owner, minlength=n)

    # Number runs of 2, 4 and 8 words by the pair of runs they consist of: equal numbers mean equal words.
    windows, size = codes, 1
    while size < WINDOW_WORDS and len(windows) > size:
        pairs = windows[:-size] * (int(windows.max()) + 1) + windows[size:]
        windows, size = np.unique(pairs, return_inverse=True)[1], size * 2
    repeats = np.zeros(n, np.int64)
    if size == WINDOW_WORDS:
        starts = np.flatnonzero(owner[: len(windows)] == owner[size - 1 :])
        starts = starts[_repeated(owner[starts], windows[starts])]
        cover = np.bincount(starts, minlength=len(owner) + 1) - np.bincount(starts + size, minlength=len(owner) + 1)
        repeats = np.bincount(owner[np.cumsum(cover)[:-1] > 0], minlength=n)

    lines = pc.split_pattern(texts, "\n")
    line_owner = np.repeat(np.arange(n), np.diff(lines.offsets.to_numpy()))
    flat = lines.flatten()
    worded = pc.match_substring_regex(flat, r"[^\x20\x09-\x0D]").to_numpy(zero_copy_only=False)
    line_owner, line_codes = line_owner[worded], flat.dictionary_encode().indices.to_numpy().astype(np.int64)[worded]
    different = np.unique(line_owner * (len(flat) + 1) + line_codes) // (len(flat) + 1)
    dup_lines = np.bincount(line_owner, minlength=n) - np.bincount(different, minlength=n)

    measures = {"n_words": n_words, "word_chars": chars, "n_symbols": per_text(_SYMBOL[data]), "n_dup_lines": dup_lines, "n_repeat_words": repeats}
    return pa.StructArray.from_arrays([pa.array(m.astype(np.int64)) for m in measures.values()], list(measures))


def measure(df: DataFrame, text: Column) -> Column:
    """Counts of a whole text's words and faults, as one struct; a null text has none.

    Words are runs without ASCII white space. ``word_chars`` counts their characters,
    ``n_symbols`` the characters ``#*$%&|<>``, ``n_dup_lines`` lines with a word that
    equal an earlier line, and ``n_repeat_words`` words inside an eight-word run that the
    text holds more than once.
    """
    share(df.sparkSession, None)

    @F.arrow_udf(MEASURES)
    def measured(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            parts = [_measure(texts) for texts in slices(filled(batch))]
            yield pa.concat_arrays(parts) if parts else _measure(filled(batch))

    return measured(text)


def failures(m: Column) -> dict[str, Column]:
    """The rules, each true where a document's measures fail it."""
    return {
        "few_words": m["n_words"] < LEAST_WORDS,
        "repeated_words": 100 * m["n_repeat_words"] > MOST_REPEATED_PERCENT * m["n_words"],
        "symbols": 10 * m["n_symbols"] > m["word_chars"],
        "repeated_lines": 5 * m["n_dup_lines"] > m["n_words"],
    }


def document_fails(m: Column) -> Column:
    """Whether a document goes for its own text: too few words or too many repeated ones."""
    rules = failures(m)
    return rules["few_words"] | rules["repeated_words"]


def host_verdicts(measured: DataFrame, host: str, measures: str) -> DataFrame:
    """One row per host: ``host``, its shrunk share of failures for each rule, and ``host_kept``.

    The prior is fitted by the mean and variance of the hosts' shares. Where
    hosts do not differ (or there is one), their common share counts like
    ``1000`` documents. Rows without a host get no verdict.
    """
    rules = failures(F.col(measures))
    hosts = measured.where(F.col(host).isNotNull()).groupBy(F.col(host).alias("host")).agg(
        F.count("*").alias("n"), *[F.sum(rule.cast("long")).alias(name) for name, rule in rules.items()]
    )
    moments = hosts.agg(*[f(F.col(r) / F.col("n")).alias(f"{r}_{k}") for r in rules for k, f in (("mean", F.avg), ("var", F.var_pop))])
    shrunk = []
    for r in rules:
        mean, var = F.col(f"{r}_mean"), F.col(f"{r}_var")
        weight = F.when(var > 0, F.least(F.greatest(mean * (1 - mean) / var - 1, F.lit(1.0)), F.lit(1000.0))).otherwise(1000.0)
        shrunk.append(((F.col(r) + mean * weight) / (F.col("n") + weight)).alias(r))
    shares = hosts.join(F.broadcast(moments)).select("host", *shrunk)  # one row of moments
    return shares.withColumn("host_kept", F.greatest(*rules) < HOST_LIMIT)


def judge(measured: DataFrame, host: str, measures: str) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to documents with a measures column.

    ``measured`` is read twice, so pass a written table. Its rows stay where they are as long as
    the names of rejected hosts fit ``LISTED_BYTES``. Beyond that they are joined by host, and
    the documents of every host are dealt over ``HOST_PARTS`` parts.
    """
    verdicts = host_verdicts(measured, host, measures)
    rejected = written(verdicts.where("not host_kept").select(F.col("host").alias("_host")), "rejected-hosts")
    size = rejected.agg(F.sum(F.octet_length("_host") + 32)).first()[0] or 0
    same = F.col(host) == F.col("_host")
    if size <= LISTED_BYTES:
        judged = measured.join(F.broadcast(rejected), same, "left")
    else:
        dealt = measured.withColumn("_part", F.pmod(F.monotonically_increasing_id(), F.lit(HOST_PARTS)))
        parts = rejected.select("_host", F.explode(F.sequence(F.lit(0), F.lit(HOST_PARTS - 1))).alias("_host_part"))
        judged = dealt.join(parts, same & (F.col("_part") == F.col("_host_part")), "left").drop("_part", "_host_part")
    failed = document_fails(F.col(measures))
    return judged.withColumn("base_failed", failed).withColumn("kept", ~failed & F.col("_host").isNull()).drop("_host")
