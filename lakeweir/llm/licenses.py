"""License statement detection using conditional compression.

A block of text compresses much better if the compression dictionary contains the license it quotes. Each block around
a keyword is therefore compressed with each template as a raw zstandard dictionary, and the templates are ranked by
bytes saved. Templates that reach the savings threshold are verified by word-level alignment with the block, which
also yields an exact diff.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from difflib import SequenceMatcher
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeweir.llm.alignment import find_best_alignments
from lakeweir.llm.arrays import slice_text_batches
from lakeweir.llm.corpus import select_documents
from lakeweir.llm.license_templates import (
    KEYWORD_PREFIXES,
    LICENSE_TEMPLATES,
    LicenseTemplate,
)

# A candidate template must save at least this fraction of the bytes it saves when compressing its own text.
MIN_REDUCTION = 0.25
MIN_CELL_WORDS = 8

_WORD_PATTERN = re.compile(r"[^\W_]+")
_CONFIRMED_MATCH_SCHEMA = """doc_id long, license string, template long, first_word long, end_word long, saved_bytes long,
                compression_rank long, edits long, matched_words long, differences array<string>"""


def find_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = LICENSE_TEMPLATES,
    cues: Sequence[str] = KEYWORD_PREFIXES,
    max_edit_rate: float = 0.1,
) -> DataFrame:
    """Return one row per license statement, with its zero-based word offsets and ``template`` index.

    Matching ignores case, punctuation and line breaks. A statement's word-level edit rate against its template must be
    below ``max_edit_rate``, so short ones must match exactly. ``differences`` lists the text that is missing (``-``)
    or added (``+``). Overlapping matches are deduplicated by highest matched words minus edits, then best
    ``compression_rank``, then lowest template index. Documents with no statement, including empty ones, produce no
    rows. The corpus conventions in ``lakeweir.llm.corpus`` apply.
    """
    templates, cues = tuple(templates), tuple(cues)
    if not templates or not all(
        _find_keyword_positions(_tokenize(template.text), cues)
        for template in templates
    ):
        raise ValueError(
            "There must be templates, and each needs a word that begins with a cue"
        )
    candidate_docs = select_documents(docs).where(
        F.lower("text").rlike("|".join(map(re.escape, cues)))
    )
    matches = candidate_docs.mapInArrow(
        partial(_scan, templates=templates, cues=cues, rate=max_edit_rate),
        _CONFIRMED_MATCH_SCHEMA,
    )

    doc_window = Window.partitionBy("doc_id").orderBy(
        "first_word", "end_word", "template"
    )
    max_previous_end = F.max("end_word").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_start_flag = matches.withColumn(
        "opens", F.coalesce(F.col("first_word") >= max_previous_end, F.lit(True))
    )
    with_statement_id = with_start_flag.withColumn(
        "statement", F.count_if("opens").over(doc_window)
    )
    sort_keys = (
        F.expr("edits - matched_words"),
        "compression_rank",
        "template",
        "first_word",
        F.desc("saved_bytes"),
    )
    match_rank = F.row_number().over(
        Window.partitionBy("doc_id", "statement").orderBy(*sort_keys)
    )
    return (
        with_statement_id.withColumn("place", match_rank)
        .where("place = 1")
        .select(matches.columns)
    )


class _LicenseScanner:
    """Matches text against tokenized license templates and their compression dictionaries."""

    def __init__(
        self, templates: Sequence[LicenseTemplate], cues: tuple[str, ...], rate: float
    ) -> None:
        self._licenses = [template.license for template in templates]
        self._wordings = [_tokenize(template.text) for template in templates]
        self._cues, self._rate = cues, rate
        self._plain = _create_compressor()
        self._primed = [
            _create_compressor(_encode_words(words)) for words in self._wordings
        ]
        self._own_savings = [
            self._savings(words)[template_index]
            for template_index, words in enumerate(self._wordings)
        ]
        # Size blocks per template: in a long block, a short template's savings are indistinguishable from noise.
        self._cells = [
            max(MIN_CELL_WORDS, 1 << int(len(words) * (1 + rate)).bit_length())
            for words in self._wordings
        ]

    def statements(self, text: str) -> Iterator[dict[str, object]]:
        """Yield the confirmed matches in each candidate block."""
        words = _tokenize(text)
        keyword_positions = _find_keyword_positions(words, self._cues)
        for cell_size in sorted(set(self._cells)):
            # A block spans a keyword's cell and both adjacent cells, so it covers any statement with that keyword.
            for cell_index in sorted(
                {position // cell_size for position in keyword_positions}
            ):
                yield from self._rank(
                    words,
                    max(0, cell_index - 1) * cell_size,
                    (cell_index + 2) * cell_size,
                    cell_size,
                )

    def _rank(
        self, words: Sequence[str], start: int, end: int, cell_size: int
    ) -> Iterator[dict[str, object]]:
        savings = self._savings(words[start:end])
        for rank, template_index in enumerate(
            np.argsort(-savings, kind="stable").tolist(), 1
        ):
            if (
                self._cells[template_index] == cell_size
                and savings[template_index]
                >= MIN_REDUCTION * self._own_savings[template_index]
            ):
                compression_stats = {
                    "saved_bytes": int(savings[template_index]),
                    "compression_rank": rank,
                }
                yield from (
                    match | compression_stats
                    for match in self._confirm(template_index, words, start, end)
                )

    def _savings(self, words: Sequence[str]) -> np.ndarray:
        block = _encode_words(words)
        return len(self._plain.compress(block)) - np.array(
            [len(compressor.compress(block)) for compressor in self._primed]
        )

    def _confirm(
        self, template_index: int, words: Sequence[str], start: int, end: int
    ) -> Iterator[dict[str, object]]:
        template_words = self._wordings[template_index]
        unmatched_hashes = np.array([[hash(word) for word in words[start:end]]])
        while True:
            edits, match_start, match_end = (
                int(values[0])
                for values in find_best_alignments(
                    np.array([*map(hash, template_words)]), unmatched_hashes
                )
            )
            if (
                edits
                and edits >= self._rate * len(template_words)
                or match_start == match_end
            ):
                return
            unmatched_hashes[0, match_start:match_end] = hash("")
            matcher = SequenceMatcher(
                None,
                template_words,
                words[start + match_start : start + match_end],
                autojunk=False,
            )
            yield {
                "license": self._licenses[template_index],
                "template": template_index,
                "first_word": start + match_start,
                "end_word": start + match_end,
                "edits": edits,
                "matched_words": sum(
                    block.size for block in matcher.get_matching_blocks()
                ),
                "differences": list(_format_diff(matcher)),
            }


def _scan(
    batches: Iterable[pa.RecordBatch],
    templates: Sequence[LicenseTemplate],
    cues: tuple[str, ...],
    rate: float,
) -> Iterator[pa.RecordBatch]:
    scanner = _LicenseScanner(templates, cues, rate)
    column_types = {"license": pa.string(), "differences": pa.list_(pa.string())}
    column_names = [column.split()[0] for column in _CONFIRMED_MATCH_SCHEMA.split(",")]
    schema = pa.schema(
        [(name, column_types.get(name, pa.int64())) for name in column_names]
    )
    for batch in slice_text_batches(batches):
        rows = batch.to_pylist()
        matches = [
            statement | {"doc_id": row["doc_id"]}
            for row in rows
            for statement in scanner.statements(row["text"])
        ]
        yield pa.RecordBatch.from_pylist(matches, schema)


def _tokenize(text: str) -> list[str]:
    return _WORD_PATTERN.findall(text.lower())


def _encode_words(words: Sequence[str]) -> bytes:
    return f" {' '.join(words)} ".encode()


def _find_keyword_positions(words: Sequence[str], cues: tuple[str, ...]) -> list[int]:
    return [position for position, word in enumerate(words) if word.startswith(cues)]


def _create_compressor(dictionary: bytes | None = None) -> zstandard.ZstdCompressor:
    """Return a compressor that leaves literals uncompressed, so size differences reflect only matches."""
    raw_dict = dictionary and zstandard.ZstdCompressionDict(
        dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    search_params = {
        "window_log": 17,
        "hash_log": 14,
        "chain_log": 12,
        "search_log": 1,
        "min_match": 6,
        "target_length": 1,
    }
    compression_params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_FAST, **search_params
    )
    return zstandard.ZstdCompressor(
        dict_data=raw_dict, compression_params=compression_params
    )


def _format_diff(matcher: SequenceMatcher) -> Iterator[str]:
    for (
        tag,
        template_start,
        template_end,
        match_start,
        match_end,
    ) in matcher.get_opcodes():
        if tag in ("delete", "replace"):
            yield "-" + " ".join(matcher.a[template_start:template_end])
        if tag in ("insert", "replace"):
            yield "+" + " ".join(matcher.b[match_start:match_end])
