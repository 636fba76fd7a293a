"""Numbering the occurrences of a word without holding a copy of the word for each."""

from types import SimpleNamespace

import pandas as pd

from fleetflow.operators.words import number_occurrences


class Grouped:
    """Stands for a grouped stream and gives back the function that Spark would call for each word."""

    def groupBy(self, key):
        return self

    def applyInPandasWithState(self, function, *schemas):
        return function


def test_places_of_a_word_are_numbered_in_pieces():
    number, seen = number_occurrences(Grouped()), []
    frames = [pd.DataFrame({"sentence_id": range(start, 25000, 2), "pos": 0, "word": "a"}) for start in (1, 0)]
    found = list(number(("a",), iter(frames), SimpleNamespace(exists=True, get=(7,), update=seen.append)))
    assert max(map(len, found)) == 10000 and seen == [(25007,)]
    rows = pd.concat(found)
    assert list(rows.columns) == ["sentence_id", "pos", "word", "n"] and set(rows.word) == {"a"}
    assert (rows.n == rows.sentence_id + 8).all() and rows.n.is_monotonic_increasing
