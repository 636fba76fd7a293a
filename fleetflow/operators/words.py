"""The documented word count: words of a text stream and their counts."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetflow.operators.sequence import running_count

#: Word separators: ASCII space, tab, CR and LF only; every other character,
#: no-break and ideographic spaces included, is part of a word.
SEPARATORS = "[ \t\r\n]+"


def split_words(texts: DataFrame, id_col: str = "sentence_id", text_col: str = "sentence") -> DataFrame:
    """One row per word occurrence: id, 0-based position among the text's words, word."""
    words = F.filter(F.split(F.col(text_col), SEPARATORS), lambda w: w != "")
    return (texts.select(id_col, F.posexplode(words).alias("pos", "word"))
            .select(id_col, F.col("pos").cast("int").alias("pos"), "word"))


def word_totals(words: DataFrame) -> DataFrame:
    """Occurrences per distinct word (case and Unicode kept as is)."""
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def running_word_count(words: DataFrame, id_col: str = "sentence_id",
                       ids_per_bucket: int = 4096) -> DataFrame:
    """Each occurrence with the count of the same word at or before it in (id, pos) order.

    A frequent word is counted in id buckets, so no single window holds all of
    its occurrences.
    """
    bucket = F.floor(F.col(id_col) / F.lit(ids_per_bucket))
    return running_count(words, "word", [id_col, "pos"], bucket)


def number_occurrences(words: DataFrame, piece: int = 10000) -> DataFrame:
    """The stream ``words`` (sentence_id, pos, word) with ``n``, the count of the same word up to then.

    The state is one number per word. Within a batch, occurrences count in (sentence_id, pos) order, and
    batches count in the order they come, so sentences that come in order of their ids give the
    rows of :func:`running_word_count`, however they are split. A task holds one word's
    places of one batch at a time and returns them ``piece`` rows at a time; the stream's trigger bounds the batch.
    """
    def number(key, frames, state):
        before = state.get[0] if state.exists else 0
        # The places alone are kept; a copy of the word for each would take several times their memory.
        rows = pd.concat([x[["sentence_id", "pos"]] for x in frames]).sort_values(["sentence_id", "pos"], na_position="first")
        state.update((before + len(rows),))
        for start in range(0, len(rows), piece):
            some = rows.iloc[start:start + piece]
            yield some.assign(word=key[0], n=np.arange(before + start + 1, before + start + len(some) + 1))

    return words.groupBy("word").applyInPandasWithState(
        number, "sentence_id long, pos int, word string, n long", "seen long", "append", "NoTimeout")


def top_words(totals: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent words, ties by word in code-point order."""
    from pyspark.sql import Window
    top = totals.orderBy(F.col("n").desc(), F.col("word").asc()).limit(k)
    w = Window.orderBy(F.col("n").desc(), F.col("word").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "word", "n")
