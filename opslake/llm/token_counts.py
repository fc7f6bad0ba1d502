"""Count unigram tokens without materializing the token list.

An Aho-Corasick automaton finds every vocabulary piece in a text. The Viterbi recursion over those
matches keeps only the best score and its token count at each position, so it needs no
backpointers. The rules match the unigram encoders of SentencePiece and `tokenizers`:

- Ties between paths are broken in favour of the longest final piece.
- A character with no single-character piece can be treated as unknown, at the minimum score - 10.
- An unknown character counts as one token per UTF-8 byte if the vocabulary has byte fallback.
  Otherwise each run of unknown characters counts as one token.

Scores are accumulated in double precision, as in `tokenizers`. SentencePiece uses single precision,
so it misses the best path when the vocabulary contains an extreme score such as -1e9.
"""

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from opslake.llm import batches
from opslake.llm.word_memo import PUNCTUATION, SPACES, WordCache, make_word_converter

UNKNOWN_PENALTY = 10.0
_SPACE_MARK = "▁"


class UnigramCounter:
    """Counts the tokens in the highest-scoring segmentation under a SentencePiece model."""

    def __init__(self, model_proto: bytes):
        processor = self._processor = sentencepiece.SentencePieceProcessor(
            model_proto=model_proto
        )
        piece_ids = range(processor.get_piece_size())
        reserved_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
            processor.is_byte,
        )
        self._scores = {
            processor.id_to_piece(piece_id).replace(
                _SPACE_MARK, " "
            ): processor.get_score(piece_id)
            for piece_id in piece_ids
            if not any(is_reserved(piece_id) for is_reserved in reserved_checks)
        }
        self._has_bytes = any(map(processor.is_byte, piece_ids))
        self._unknown_score = min(self._scores.values()) - UNKNOWN_PENALTY
        self._automaton = ahocorasick.Automaton()
        for piece, score in self._scores.items():
            self._automaton.add_word(piece, (len(piece), score))
        self._automaton.make_automaton()
        self._memo = WordCache(
            make_word_converter(lambda word: [self._count(word)]), self._separators()
        )

    def _separators(self) -> str:
        """Return the separators that no piece or run of unknowns joins to the preceding word."""
        unsafe_chars = {
            next_char
            for piece in self._scores
            for prev_char, next_char in zip(piece, piece[1:])
            if prev_char.isalpha() or (prev_char > " " and next_char in SPACES)
        }
        return "".join(
            char
            for char in SPACES + PUNCTUATION
            if char not in unsafe_chars and (self._has_bytes or char in self._scores)
        )

    def _count(self, text: str) -> int:
        scores, counts, was_unknown = [0.0], [0], False
        # Matches are ordered by end position, longest first, so a strict comparison breaks ties.
        matches = self._automaton.iter(text)
        match = next(matches, None)
        for position, char in enumerate(text):
            best_score, count = -np.inf, 0
            while match and match[0] == position:
                length, score = match[1]
                if scores[-length] + score > best_score:
                    best_score = scores[-length] + score
                    count = counts[-length] + 1
                match = next(matches, None)
            is_unknown = (
                char not in self._scores
                and scores[-1] + self._unknown_score > best_score
            )
            if is_unknown:
                added_tokens = (
                    len(char.encode()) if self._has_bytes else int(not was_unknown)
                )
                best_score = scores[-1] + self._unknown_score
                count = counts[-1] + added_tokens
            scores.append(best_score)
            counts.append(count)
            was_unknown = is_unknown
        return counts[-1]

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text after applying the model's normalization."""
        normalized = map(self._processor.normalize, texts.to_pylist())
        unescaped = pa.array(
            [text.replace(_SPACE_MARK, " ") for text in normalized], pa.string()
        )
        counts, offsets = self._memo.apply(unescaped)
        return np.diff(batches.sizes_to_offsets(counts)[offsets])


def with_token_counts(
    df: DataFrame, model_proto: bytes, text_col: str = "text"
) -> DataFrame:
    """Add `n_tokens`, the full text's unigram token count under a serialized SentencePiece model.

    The model's pieces and scores are treated as a unigram vocabulary regardless of model type. Null
    or empty text has 0 tokens. Rows are processed independently, without a shuffle, so duplicates
    are preserved and empty input gives empty output. Other columns pass through, and an existing
    `n_tokens` column is replaced.
    """
    get_counter = batches.cache_per_worker(df.sparkSession, UnigramCounter, model_proto)
    count_udf = batches.sliced_udf(
        lambda texts: pa.array(get_counter().count(texts)), "bigint"
    )
    return df.withColumn("n_tokens", count_udf(batches.sanitize_text(text_col)))
