"""Tokenising with a SentencePiece vocabulary, by joining a lattice.

A block of documents repeats its words, so each of its distinct words is
tokenised once.  The substrings of all words are joined with the piece table,
which gives the edges of a lattice, and the edges are folded into the words'
pieces.  For unigram models the fold is Viterbi's best path.  BPE vocabularies
define another segmentation (best-ranked merge first), so for them the fold
replays the merges over the same edges.

The piece table is as large as the vocabulary, which is fixed, so each task has
it.  A document needs nothing of another one, so no row is shuffled or stored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuvee.llm.tables import text_bytes

SPACE = "▁"
# Marks the borders of words: a byte that UTF-8 text never has.
BORDER = b"\xff"
# Words whose lattices are joined and folded together.
FOLDED = 20_000
# Marks of places inside a piece and behind a word's last one.
INSIDE, LAST = -2, -1


def piece_table(spark: SparkSession, model_file: str) -> DataFrame:
    """(piece, id, score) of a model's ordinary pieces."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    rows = [(model.id_to_piece(i), i, float(model.get_score(i))) for i in range(model.vocab_size())
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    return spark.createDataFrame(rows, "piece string, id int, score double")


def merged(word, start, end, score, single):
    """The edges that are a word's pieces under BPE: of all edges that join two
    neighbouring pieces, the best-scored one (the leftmost among equals) is
    taken, until none is left.  All words take a step at once."""
    following = np.full(end.max() + 1, LAST)  # where the piece that starts here ends
    following[start[single]] = end[single]
    piece = np.zeros(len(following), np.int64)
    piece[start[single]] = np.flatnonzero(single)
    edge = np.flatnonzero(~single)
    edge = edge[np.lexsort((start[edge], -score[edge], word[edge]))]
    w, s, e = word[edge], start[edge], end[edge]
    while len(edge):
        middle = following[s]
        best = np.flatnonzero(following[middle] == e)
        best = best[np.diff(w[best], prepend=-1) != 0]
        following[s[best]], following[middle[best]], piece[s[best]] = e[best], INSIDE, edge[best]
        moved = np.zeros(word.max() + 1, bool)
        moved[w[best]] = True
        left = moved[w] & (following[s] != INSIDE) & (following[e] != INSIDE) & (following[s] != e)
        edge, w, s, e = edge[left], w[left], s[left], e[left]
    return piece[following >= 0]


def best_path(word, start, end, score, single, known, unknown: float = -100.0):
    """The edges on each word's path of highest total score; a character
    without a piece costs ``unknown``."""
    score = np.where(known, score, unknown)
    total, piece = np.zeros(end.max() + 1), np.zeros(end.max() + 1, np.int64)
    first = start[np.searchsorted(word, word)]
    for place in range((start - first).max(), -1, -1):
        edge = np.flatnonzero(start - first == place)
        sums = score[edge] + total[end[edge]]
        order = np.lexsort((end[edge], sums, word[edge]))
        best = order[np.diff(word[edge][order], append=-1) != 0]
        total[start[edge[best]]], piece[start[edge[best]]] = sums[best], edge[best]
    on_path = np.zeros(len(total), bool)
    on_path[first] = True
    for place in range((start - first).max() + 1):
        at = np.unique(start[(start - first == place) & on_path[start]])
        on_path[end[piece[at]]] = True
    on_path[end[np.append(np.flatnonzero(np.diff(word)), len(word) - 1)]] = False
    return piece[on_path]


class Lattice:
    """A piece table (piece, id, score) as steps from one prefix of a piece to
    the next, so that a substring that begins no piece is not followed further."""

    def __init__(self, pieces: list[tuple], first_byte: int, unigram: bool):
        self.first_byte, self.unigram = first_byte, unigram
        steps, ids, scores = {}, [-1], [0.0]
        for piece, number, score in pieces:
            prefix = 0
            for char in piece:
                prefix = steps.setdefault(prefix << 21 | ord(char), len(ids))
                if prefix == len(ids):
                    ids.append(-1)
                    scores.append(0.0)
            ids[prefix], scores[prefix] = number, score
        self.ids, self.scores = np.array(ids, np.int32), np.array(scores)
        self.steps = np.array(sorted(steps), np.int64)
        self.prefixes = np.array([steps[step] for step in self.steps.tolist()], np.int64)

    def edges(self, chars: np.ndarray, last: np.ndarray):
        """(start, end, prefix) of every substring that is a piece, and of every
        character.  ``last`` is where the word of a character ends."""
        start = np.arange(len(chars))
        end, prefix, found = start, np.zeros(len(chars), np.int64), []
        while len(start):
            step = prefix << 21 | chars[end]
            at = np.minimum(np.searchsorted(self.steps, step), len(self.steps) - 1)
            known = self.steps[at] == step
            prefix, end = np.where(known, self.prefixes[at], 0), end + 1
            piece = self.ids[prefix] >= 0 if found else np.ones(len(start), bool)
            found.append((start[piece], end[piece], prefix[piece]))
            known &= end < last[start]
            start, end, prefix = start[known], end[known], prefix[known]
        return [np.concatenate(column) for column in zip(*found)]

    def encode(self, words: pa.Array) -> pa.Array:
        """The ids of each non-empty word."""
        parts = [self._encode(words.slice(at, FOLDED)) for at in range(0, len(words), FOLDED)]
        return pa.concat_arrays([pa.array([], pa.list_(pa.int32())), *parts])

    def _encode(self, words: pa.Array) -> pa.Array:
        chars = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), np.uint32).astype(np.int64)
        size = pc.utf8_length(words).to_numpy()
        number = np.repeat(np.arange(len(words)), size)
        start, end, prefix = self.edges(chars, np.cumsum(size)[number])
        if self.unigram:
            order = np.argsort(start, kind="stable")
            start, end, prefix = start[order], end[order], prefix[order]
        word, ids = number[start], self.ids[prefix]
        # One place more per word keeps the end of one from the start of the next.
        lattice = word, start + word, end + word, self.scores[prefix], end == start + 1
        at = best_path(*lattice, ids >= 0) if self.unigram else merged(*lattice)
        ids, count = ids[at], np.ones(len(at), np.int64)
        # A character without a piece becomes its bytes.
        missing = np.flatnonzero(ids < 0)
        codes = [[self.first_byte + b for b in chr(c).encode()] for c in chars[start[at[missing]]].tolist()]
        count[missing] = [len(c) for c in codes]
        flat = np.repeat(ids, count)
        flat[flat < 0] = [b for c in codes for b in c]
        ends = np.cumsum(np.bincount(word[at], count, len(words)))
        return pa.ListArray.from_arrays(np.append(0, ends).astype(np.int32), pa.array(flat, pa.int32()))


def _lattice(pieces: DataFrame, first_byte: int, unigram: bool) -> Lattice:
    return Lattice([tuple(row) for row in pieces.select("piece", "id", "score").collect()], first_byte, unigram)


def encode_words(words: DataFrame, pieces: DataFrame, first_byte: int, unigram: bool = False) -> DataFrame:
    """(word, ids) of non-empty words.  Characters without a piece become their
    UTF-8 bytes, numbered from ``first_byte``."""
    lattice = _lattice(pieces, first_byte, unigram)

    def run(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("word"), lattice.encode(batch.column("word"))], names=["word", "ids"])

    return words.select("word").mapInArrow(run, "word string, ids array<int>")


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of some texts in one array, and their number per text.  Pieces
    hold spaces at their start only and no line feed, so no piece crosses the
    borders before spaces and around line feeds."""
    try:
        texts = texts.cast(pa.string())
    except pa.ArrowInvalid:
        texts = pa.array([t.decode("utf-8", "replace") for t in texts.to_pylist()], pa.string())
    spaced = pc.replace_substring(texts, SPACE, " ").cast(pa.binary())
    spaced = pc.if_else(pc.equal(pc.binary_length(spaced), 0), b"", pc.binary_join_element_wise(b" ", spaced, b""))
    marked = pc.replace_substring(pc.replace_substring(spaced, b" ", BORDER + b" "), b"\n", BORDER + b"\n" + BORDER)
    while pc.any(pc.match_substring(marked, b" " + BORDER + b" ")).as_py():  # several spaces stay together
        marked = pc.replace_substring(marked, b" " + BORDER + b" ", b"  ")
    lists = pc.split_pattern(marked, BORDER)
    words = lists.flatten()
    filled = pc.greater(pc.binary_length(words), 0)
    before = np.append(0, np.cumsum(filled.to_numpy(zero_copy_only=False)))
    return words.filter(filled), np.diff(before[np.cumsum(pc.list_value_length(lists).to_numpy())], prepend=0)


def encode(docs: DataFrame, model_file: str, unigram: bool = False, block_words: int = 1_000_000,
           long_word: int = 32) -> DataFrame:
    """One row per document: doc_id and its token ``ids``, those that the
    SentencePiece library gives for the model.

    The model leaves text as it is but for one space put in front, and falls
    back to bytes.  Null and empty texts have no ids.  Repeated rows are
    encoded one by one.  Words of over ``long_word`` characters, which take one
    step per merge, are encoded by the library, to the same ids.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    proto = model.serialized_model_proto()
    lattice = _lattice(piece_table(docs.sparkSession, model_file), model.piece_to_id("<0x00>"), unigram)

    def block(library, doc_ids, sizes, words):
        """A block's documents with the ids of their words."""
        coded = pa.chunked_array(words, pa.binary()).combine_chunks().dictionary_encode()
        distinct = pc.replace_substring(coded.dictionary.cast(pa.string()), " ", SPACE)
        long = pc.greater(pc.utf8_length(distinct), long_word)
        known = [library.encode("\n" + w.replace(SPACE, " "))[2:] for w in distinct.filter(long).to_pylist()]
        encoded = pa.concat_arrays([lattice.encode(distinct.filter(pc.invert(long))), pa.array(known, pa.list_(pa.int32()))])
        number = np.empty(len(distinct), np.int64)
        number[np.argsort(long.to_numpy(zero_copy_only=False), kind="stable")] = np.arange(len(distinct))
        found = encoded.take(pa.array(number[coded.indices.to_numpy()]))
        ends = found.offsets.to_numpy()[np.append(0, np.cumsum(np.concatenate(sizes)))]
        ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), found.values)
        return pa.RecordBatch.from_arrays([pa.concat_arrays(doc_ids), ids], names=["doc_id", "ids"])

    def run(batches):
        library = sentencepiece.SentencePieceProcessor(model_proto=proto)
        doc_ids, sizes, held, n = [], [], [], 0
        for batch in (b.slice(at, 500) for b in batches for at in range(0, b.num_rows, 500)):
            words, counts = _words(batch.column("text"))
            ends, at = np.cumsum(counts), 0
            while at < len(counts):
                before = int(ends[at - 1]) if at else 0
                to = min(len(counts), int(np.searchsorted(ends, before + block_words - n)) + 1)
                doc_ids.append(batch.column("doc_id").slice(at, to - at))
                sizes.append(counts[at:to])
                held.append(words.slice(before, int(ends[to - 1]) - before))
                n, at = n + len(held[-1]), to
                if n >= block_words:
                    yield block(library, doc_ids, sizes, held)
                    doc_ids, sizes, held, n = [], [], [], 0
        if doc_ids:
            yield block(library, doc_ids, sizes, held)

    return docs.select(F.col("doc_id").cast("bigint"), text_bytes().alias("text")).mapInArrow(run, "doc_id bigint, ids array<int>")


def decode(encoded: DataFrame, model_file: str) -> DataFrame:
    """``encoded`` (doc_id, ids) with the ``text`` the ids stand for; null ids
    give null."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    proto = model.serialized_model_proto()
    special = np.array([model.is_control(i) or model.is_unknown(i) or model.is_unused(i) for i in range(model.vocab_size())])
    pieces = [bytes([int(p[3:-1], 16)]) if model.is_byte(i) else p.replace(SPACE, " ").encode()
              for i, p in enumerate(map(model.id_to_piece, range(model.vocab_size())))]

    def run(batches):
        library, table = sentencepiece.SentencePieceProcessor(model_proto=proto), pa.array(pieces, pa.binary())

        def text(ids):
            if ids is None:
                return None
            ids = ids.to_numpy(zero_copy_only=False)
            if not special[ids].any():
                try:
                    joined = pc.binary_join(pa.ListArray.from_arrays([0, len(ids)], table.take(pa.array(ids))), b"")
                    return joined[0].as_py().decode().removeprefix(" ")
                except UnicodeDecodeError:
                    pass
            return library.decode(ids.tolist())  # marks what is no text

        for batch in batches:
            texts = [text(i.values) for i in batch.column("ids")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("ids"), pa.array(texts, pa.string())],
                                             names=["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id bigint, ids array<int>, text string")
