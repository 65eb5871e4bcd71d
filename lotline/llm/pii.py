"""Finding and masking personal data, with patterns and a semi-Markov conditional random field.

Patterns find what is certain. The field adds what only shape and context give away: disguised e-mail addresses,
national phone numbers, IPv6, identity and account numbers, secrets, names and street addresses. An entity has at
most ``MAX_TOKENS`` tokens, and every such segment of every text is a candidate. One is set aside only where a bound
on the field's own score proves that it cannot be chosen. Nothing is shuffled.

A null text has no spans and stays null when masked. Texts of any length are read whole, each row by itself, and an
empty table gives an empty result. ``personal_data`` and ``masked`` are columns, so no other column can clash.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotline.llm.memory import release_memory
from lotline.llm.pii_examples import FORMS, Example, made_up_examples
from lotline.llm.pii_patterns import Span, pattern_spans
from lotline.llm.pii_segments import MAX_TOKENS, Segments
from lotline.llm.semi_markov import Contender, Lattice, SemiMarkovModel, fit_semi_markov
from lotline.llm.texts import from_text, ids_and_texts, struct_array

KINDS = tuple(FORMS)
# The bounds of training: the made-up examples, and the documents that each lend them one passage of ordinary words.
EXAMPLES = 2_000
CONTEXT_DOCS = 300
CONTEXT_CHARACTERS = 500

# The segments that start at this many tokens are scored together, which bounds the memory that scores take.
_BLOCK_TOKENS = 65_536

_SPAN_TYPE = "array<struct<kind: string, start: int, end: int>>"
_SPANS = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)


def _contenders(field: SemiMarkovModel, segments: Segments) -> Iterator[Contender]:
    """Of all segments as all kinds, those that score enough to be part of a best segmentation."""
    tokens = segments.tokens()
    for block in range(0, len(tokens), _BLOCK_TOKENS):
        stretch = tokens[block : block + _BLOCK_TOKENS + MAX_TOKENS - 1]
        opening = segments.opening(stretch)
        closing = segments.closing(stretch)
        by_first, by_last = field.scores(opening), field.scores(closing, len(opening))
        best_first, best_last = (
            reduce(np.maximum, scores.T) for scores in (by_first, by_last)
        )
        for length, is_whole, keys in segments.by_length(stretch):
            which, distinct = pd.factorize(keys)
            one_of_each = np.empty(len(distinct), int)
            one_of_each[which] = stretch[: len(keys)]
            form = segments.form(one_of_each, length)
            by_form = field.scores(form, len(opening + closing))
            setting_column = len(opening + closing + form)

            # No kind scores more than the sum of what each group of features gives at best.
            most = (
                best_first[: len(keys)]
                + best_last[length - 1 :]
                + by_form.max(axis=1)[which]
            )
            rows = np.flatnonzero(
                (is_whole & (most >= field.floor - field.highest(setting_column)))[
                    :_BLOCK_TOKENS
                ]
            )
            scores = field.scores(
                segments.setting(stretch[rows], length), setting_column
            )
            for group, row in (
                (by_first, rows),
                (by_last, rows + length - 1),
                (by_form, which[rows]),
            ):
                scores += group.take(row, axis=0)
            yield from field.contenders(stretch[rows], stretch[rows] + length, scores)


def _lattices(segments: Segments) -> Iterator[Lattice]:
    """Per text, all its segments with their features."""
    tokens = segments.tokens()
    places = []
    described = []
    for length, is_whole, _ in segments.by_length(tokens):
        first = tokens[np.flatnonzero(is_whole)]
        edges = segments.opening(first) + segments.closing(first + length - 1)
        places.append(np.column_stack([first, first + length]))
        described.append(
            np.column_stack(
                edges + segments.form(first, length) + segments.setting(first, length)
            )
        )
    order = np.argsort(np.concatenate(places)[:, 0], kind="stable")
    places = np.concatenate(places)[order]
    described = np.concatenate(described)[order]
    for first, end in pairwise(segments.token_bounds.tolist()):
        rows = slice(*np.searchsorted(places[:, 0], [first, end]))
        yield Lattice(end - first - 2, places[rows] - first, described[rows])


@dataclass(frozen=True)
class PiiModel:
    """The patterns, together with a fitted field whose types are ``kinds``."""

    field: SemiMarkovModel
    kinds: tuple[str, ...]

    def _tag_all(self, texts: pa.Array) -> Iterator[list[Span]]:
        segments = Segments(texts)
        contenders = sorted(_contenders(self.field, segments))
        bounds = np.searchsorted(
            [start for start, *_ in contenders], segments.token_bounds
        )
        for origin, (first, stop) in zip(
            segments.text_bounds, pairwise(bounds.tolist())
        ):
            yield [
                (
                    self.kinds[kind],
                    int(segments.starts[start] - origin),
                    int(segments.ends[end - 1] - origin),
                )
                for start, end, kind in self.field.best_entities(contenders[first:stop])
            ]

    def tag(self, text: str) -> list[Span]:
        """The entities that the field alone finds, in order."""
        return next(self._tag_all(pa.array([text], pa.string())))

    def _spans(
        self, texts: pa.Array
    ) -> Iterator[tuple[int, str, list[Span], list[Span]]]:
        """Row, text, pattern spans and added spans, of every text."""
        for row, tagged in enumerate(self._tag_all(texts)):
            text = texts[row].as_py() or ""
            certain, covered = pattern_spans(text), np.zeros(len(text), bool)
            for _, start, end in certain:
                covered[start:end] = True
            yield row, text, certain, [
                span for span in tagged if not covered[span[1] : span[2]].any()
            ]

    def find(self, texts: pa.Array) -> pa.StructArray:
        """Per text the ``certain`` spans, and all ``spans`` by kind and then by start."""
        certain = [[]] * len(texts)
        spans = [[]] * len(texts)
        for row, _, by_pattern, added in self._spans(texts):
            certain[row] = by_pattern
            spans[row] = sorted(
                by_pattern + added,
                key=lambda span: (self.kinds.index(span[0]), span[1]),
            )
        return struct_array(
            certain=pa.array(certain, _SPANS), spans=pa.array(spans, _SPANS)
        )

    def mask(self, texts: pa.Array) -> pa.Array:
        """The texts with ``<KIND>`` for each span, and null where there is none. Overlapping spans become one."""
        changed = [None] * len(texts)
        for row, text, by_pattern, added in self._spans(texts):
            parts, done = [], 0
            for kind, start, end in sorted(
                by_pattern + added, key=lambda span: (span[1], -span[2])
            ):
                if start >= done:
                    parts += [text[done:start], f"<{kind.upper()}>"]
                done = max(done, end)
            changed[row] = "".join(parts) + text[done:] if parts else None
        return pa.array(changed, pa.string())


def _labelled_lattices(
    examples: Sequence[Example], kinds: Sequence[str]
) -> Iterator[tuple[Lattice, list]]:
    segments = Segments(pa.array([text for text, _ in examples], pa.string()))
    for number, ((_, spans), lattice) in enumerate(zip(examples, _lattices(segments))):
        tokens, origin = (
            segments.token_bounds[number] + np.arange(lattice.size),
            segments.text_bounds[number],
        )
        starts, ends = (
            {
                edge: token
                for token, edge in enumerate((edges[tokens] - origin).tolist())
            }
            for edges in (segments.starts, segments.ends)
        )
        for _, start, end in spans:
            if (
                start not in starts
                or end not in ends
                or not 0 <= ends[end] - starts[start] < MAX_TOKENS
            ):
                raise ValueError(
                    f"Span {start}:{end} of example {number} is not 1 to {MAX_TOKENS} whole tokens."
                )
        yield lattice, [
            (starts[start], ends[end] + 1, kinds.index(kind))
            for kind, start, end in spans
        ]


def fit_to_examples(examples: Sequence[Example]) -> PiiModel:
    """Fit the field to short texts with labelled spans, which may bring kinds of their own.

    A span that is not made of one to ``MAX_TOKENS`` whole tokens could never be found, and raises a ``ValueError``.
    """
    kinds = tuple(
        dict.fromkeys(
            [*KINDS, *(kind for _, spans in examples for kind, _, _ in spans)]
        )
    )
    field = fit_semi_markov(_labelled_lattices(examples, kinds), len(kinds))
    release_memory()
    return PiiModel(field, kinds)


def fit_pii(
    docs: DataFrame,
    examples: int = EXAMPLES,
    context_docs: int = CONTEXT_DOCS,
    context_characters: int = CONTEXT_CHARACTERS,
) -> PiiModel:
    """Fit the field to this many made-up ``examples``, set among ordinary words of the corpus.

    Those come from at most ``context_docs`` documents, which each lend ``context_characters`` from a place that
    their id picks. The three bound training alone; the fitted model reads every text whole.
    """
    places = F.greatest(F.length("text") - context_characters + 1, F.lit(1))
    passage = F.substring(
        "text", F.pmod(F.hash("doc_id"), places) + 1, context_characters
    )
    passages = ids_and_texts(docs).select("doc_id", passage.alias("passage"))
    # Without the filter, every task would send in a whole sample of its own.
    lot = F.pmod(F.xxhash64("doc_id"), F.lit(docs.count() + 1))
    sample = (
        passages.where(lot < 2 * context_docs)
        .orderBy(lot, "passage")
        .limit(context_docs)
        .collect()
    )
    return fit_to_examples(made_up_examples([row.passage for row in sample], examples))


def personal_data(model: PiiModel) -> Column:
    """For the column ``text``, a struct of its ``certain`` spans, which patterns found, and of all its ``spans``.

    A span has a ``kind``, a ``start`` and an ``end``, in code points from 0 with the end excluded.
    """
    return from_text(model.find, f"certain {_SPAN_TYPE}, spans {_SPAN_TYPE}")


def masked(model: PiiModel) -> Column:
    """The column ``text`` with a placeholder such as ``<EMAIL>`` for each span."""
    return F.coalesce(from_text(model.mask, "string"), F.col("text"))
