"""Subword encoding with seeded merge dropout, and decoding without loss."""

from __future__ import annotations

import os
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockledger.llm.textbatch import SpanHasher, mix, ragged_positions, text_slices

SPACE_MARK = "▁"
NO_MERGE = np.iinfo(np.int64).max
DROPOUT = 0.1
# Words of more symbols are merged one by one, with a heap as their agenda.
LONG_WORD = 200


class SubwordModel:
    """Vocabulary of a byte-fallback BPE model, with every merge it allows."""

    def __init__(self, model_path: str) -> None:
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_path)
        ids = range(model.get_piece_size())
        plain = {model.id_to_piece(k): k for k in ids if not (model.is_control(k) or model.is_unknown(k) or model.is_byte(k))}
        self.byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
        self.size = len(ids)
        self.char_ids = {ord(p): k for p, k in plain.items() if len(p) == 1 and p != SPACE_MARK}
        self.char_ids[ord(" ")] = plain[SPACE_MARK]
        texts = {k: p.replace(SPACE_MARK, " ").encode() for p, k in plain.items()}
        texts |= {int(k): bytes([b]) for b, k in enumerate(self.byte_ids)}
        self.piece_bytes = [texts.get(k, b"") for k in ids]
        merges = {
            (plain[p[:i]] * self.size + plain[p[i:]]): k
            for p, k in plain.items()
            for i in range(1, len(p))
            if p[:i] in plain and p[i:] in plain
        }
        self.pairs = np.array(sorted(merges), np.int64)
        self.merged = np.array([merges[k] for k in self.pairs.tolist()], np.int64)
        order = sorted(plain.values(), key=lambda k: (-model.get_score(k), k))
        self.rank = np.zeros(self.size, np.int64)
        self.rank[order] = np.arange(len(order))


class Encoder:
    """Encodes slices of text.

    Each different word of a slice is merged once without dropout.  Only where
    dropout skips one of these merges is a word merged on its own.
    """

    def __init__(self, model: SubwordModel, dropout: float, seed: int) -> None:
        self.model, self.seed = model, np.uint64(seed)
        self.threshold = np.uint64(round(dropout * 2**32))
        self.symbol_of = np.arange(0x110000, dtype=np.int32) + model.size  # unknown characters keep their code
        self.symbol_of[list(model.char_ids)] = list(model.char_ids.values())
        self.hashed = SpanHasher()
        self.pairs = dict(zip(model.pairs.tolist(), model.merged.tolist(), strict=True))
        self.piece_lengths = np.array([len(p) for p in model.piece_bytes])
        self.piece_starts = np.cumsum(self.piece_lengths) - self.piece_lengths
        self.all_bytes = np.frombuffer(b"".join(model.piece_bytes), np.uint8)

    def skips(self, keys: np.ndarray, merges: np.ndarray) -> np.ndarray:
        """Whether words with these keys skip these merges (place and product as one number)."""
        return mix(keys + merges.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32) < self.threshold

    def merge_long(self, symbols: list[int], key: int | None) -> tuple[list[int], list[int]]:
        """Merge one long word as :meth:`merge_words` does, in time that hardly grows faster than the word.

        Returns its tokens and the merges made.
        """
        size, ranks, pairs = self.model.size, self.model.rank, self.pairs
        after, before = list(range(1, len(symbols) + 1)), list(range(-1, len(symbols) - 1))
        made: list[int] = []

        def candidates(places: list[int]) -> list[tuple[int, int, int, int]]:
            """Merges that may start at these places, as rank, place, pair and product."""
            found = []
            for k in places:
                if k >= 0 and after[k] < len(symbols) and symbols[after[k]] < size:
                    pair = symbols[k] * size + symbols[after[k]]
                    if (product := pairs.get(pair)) is not None:
                        found.append((int(ranks[product]), k, pair, product))
            if key is None or not found:
                return found
            skipped = self.skips(np.full(len(found), key, np.uint64), np.array([k * size + product for _, k, _, product in found]))
            return [c for c, skip in zip(found, skipped.tolist(), strict=True) if not skip]

        agenda = candidates(list(range(len(symbols))))
        heapify(agenda)
        while agenda:
            _, k, pair, product = heappop(agenda)
            right = after[k]
            if symbols[k] < 0 or right >= len(symbols) or symbols[k] * size + symbols[right] != pair:
                continue
            made.append(k * size + product)
            symbols[k], symbols[right], after[k] = product, -1, after[right]
            if after[k] < len(symbols):
                before[after[k]] = k
            for c in candidates([before[k], k]):
                heappush(agenda, c)
        return [s for s in symbols if s >= 0], made

    def merge_words(
        self, symbols: np.ndarray, lengths: np.ndarray, keys: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Tokens of many words, their number in each word, all merges made, and their number in each word."""
        long = lengths > LONG_WORD
        if not long.any():
            return self.merge_short(symbols, lengths, keys)
        starts, order = np.cumsum(lengths) - lengths, np.argsort(long, kind="stable")
        short = order[: len(order) - long.sum()]
        results = self.merge_short(symbols[ragged_positions(starts[short], lengths[short])], lengths[short], None if keys is None else keys[short])
        found = [self.merge_long(symbols[starts[k] : starts[k] + lengths[k]].tolist(), None if keys is None else int(keys[k])) for k in np.flatnonzero(long)]
        out = []
        for side in (0, 1):
            values = np.concatenate([results[2 * side], *(np.array(f[side], np.int64) for f in found)])
            counts = np.concatenate([results[2 * side + 1], [len(f[side]) for f in found]]).astype(np.int64)
            back = np.argsort(order, kind="stable")
            out += [values[ragged_positions((np.cumsum(counts) - counts)[back], counts[back])], counts[back]]
        return tuple(out)

    def merge_short(
        self, symbols: np.ndarray, lengths: np.ndarray, keys: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Merge the symbols of many words at once.

        In every round each word merges the best pair on its agenda: the one
        with the lowest rank, then the leftmost.  A hash of the word's key, the
        pair's place and its product skips a candidate for good; without keys
        none is skipped.  Returns all tokens, their number in each word, all
        merges made, and their number in each word.
        """
        word = np.repeat(np.arange(len(lengths)), lengths)
        place = np.arange(len(symbols)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        done, made = ([(np.zeros(0, np.int64), np.zeros(0, np.int64))] for _ in range(2))
        symbols = symbols.astype(np.int64)
        while len(symbols):
            pair = symbols[:-1] * self.model.size + symbols[1:]
            at = np.minimum(np.searchsorted(self.model.pairs, pair), len(self.model.pairs) - 1)
            fits = (self.model.pairs[at] == pair) & (word[:-1] == word[1:]) & (symbols[1:] < self.model.size)
            index = np.flatnonzero(fits)
            product = self.model.merged[at[index]]
            if keys is not None:
                kept = ~self.skips(keys[word[index]], place[index] * self.model.size + product)
                index, product = index[kept], product[kept]
            best = np.full(len(symbols), NO_MERGE)
            best[index] = self.model.rank[product] << 32 | index
            first = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
            winner = np.minimum.reduceat(best, first)
            open_words = winner < NO_MERGE
            left = winner[open_words] & 0xFFFFFFFF
            finished = ~np.repeat(open_words, np.diff(np.append(first, len(symbols))))
            done.append((word[finished], symbols[finished]))
            symbols[left] = self.model.merged[at[left]]
            made.append((word[left], place[left] * self.model.size + symbols[left]))
            keep = ~finished
            keep[left + 1] = False
            symbols, word, place = symbols[keep], word[keep], place[keep]
        found = []
        for rows in (done, made):
            words, values = (np.concatenate(x) for x in zip(*rows, strict=True))
            found += [values[np.argsort(words, kind="stable")], np.bincount(words, minlength=len(lengths))]
        return tuple(found)

    def encode(self, texts: list[str], text_keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of all texts, one after the other, and each text's number of tokens."""
        codes = np.frombuffer("".join(f" {t}" for t in texts).encode("utf-32-le", "surrogatepass"), np.uint32)
        sizes = np.array([len(t) + 1 for t in texts])
        symbols, space = self.symbol_of[codes], codes == 32
        unknown = symbols >= self.model.size
        begins = space & ~np.concatenate([[False], space[:-1]]) | unknown | np.concatenate([[False], unknown[:-1]])
        text_starts = np.cumsum(sizes) - sizes
        begins[text_starts] = True
        starts = np.flatnonzero(begins)
        ends = np.append(starts[1:], len(codes))
        text_of = np.searchsorted(text_starts, starts, side="right") - 1
        _, sample, word = np.unique(self.hashed(symbols, starts, ends), return_index=True, return_inverse=True)
        lengths = ends - starts
        tokens, counts, merges, n_merges = self.merge_words(symbols[ragged_positions(starts[sample], lengths[sample])], lengths[sample])
        if self.threshold:
            keys = mix(mix(text_keys + self.seed)[text_of] + (starts - text_starts[text_of]).astype(np.uint64))
            here = ragged_positions((np.cumsum(n_merges) - n_merges)[word], n_merges[word])
            place = np.repeat(np.arange(len(word)), n_merges[word])
            own = np.unique(place[self.skips(keys[place], merges[here])])
            own_tokens, own_counts, _, _ = self.merge_words(symbols[ragged_positions(starts[own], lengths[own])], lengths[own], keys[own])
            word[own] = len(counts) + np.arange(len(own))
            tokens, counts = np.concatenate([tokens, own_tokens]), np.concatenate([counts, own_counts])
        tokens, counts = self.spell_unknown(tokens, counts)
        token_starts = np.cumsum(counts) - counts
        per_text = np.bincount(text_of, weights=counts[word], minlength=len(texts)).astype(np.int64)
        return tokens[ragged_positions(token_starts[word], counts[word])], per_text

    def spell_unknown(self, tokens: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Write characters outside the vocabulary as the tokens of their bytes.

        Such a character is always a word of its own.
        """
        strange = np.flatnonzero(tokens >= self.model.size)
        chars, index = np.unique(tokens[strange] - self.model.size, return_inverse=True)
        spelled = [self.model.byte_ids[np.frombuffer(chr(c).encode("utf-8", "surrogatepass"), np.uint8)] for c in chars]
        pool = np.concatenate([tokens, *spelled])
        widths = np.array([len(x) for x in spelled], np.int64)
        starts, lengths = np.arange(len(tokens)), np.ones(len(tokens), np.int64)
        starts[strange], lengths[strange] = (len(tokens) + np.cumsum(widths) - widths)[index], widths[index]
        word = np.repeat(np.arange(len(counts)), counts)
        counts = counts.copy()
        counts[word[strange]] = widths[index]
        return pool[ragged_positions(starts, lengths)].astype(np.int32), counts

    def decode(self, tokens: np.ndarray, per_text: np.ndarray) -> list[bytes]:
        """UTF-8 bytes of every text."""
        lengths = self.piece_lengths[tokens]
        joined = self.all_bytes[ragged_positions(self.piece_starts[tokens], lengths)].tobytes()
        ends = np.concatenate([[0], np.cumsum(lengths)])[np.concatenate([[0], np.cumsum(per_text)])]
        return [joined[a + 1 : b] for a, b in zip(ends[:-1], ends[1:], strict=True)]


def load_model(model_path: str | None = None) -> SubwordModel:
    """Read a model file on the driver; by default the 32k BPE model in ``TOKENIZER_DIR``."""
    return SubwordModel(model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def encode_texts(
    docs: DataFrame,
    model: SubwordModel,
    dropout: float = DROPOUT,
    seed: int = 1,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Encode every whole text into subword ids.

    Returns ``doc_id``, ``token_ids``, ``n_tokens`` and ``lossless``, which
    says that the tokens decode to the text's very bytes.

    Candidate merges are skipped at the rate ``dropout``, by a hash of the
    seed, the document, the word's place in it and the merge, so every
    occurrence of a word is drawn anew.  A rerun gives
    the same tokens, another seed gives others, and at rate 0 the tokens are
    those of the model's own encoder.  Characters outside the vocabulary become
    their bytes.

    A null text counts as empty and has the single token of the leading space,
    as an empty one has.  Bytes that are no valid UTF-8 are replaced, which
    ``lossless`` then shows.  Repeated rows get equal tokens.  Other columns
    are ignored.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.xxhash64(id_col, text_col).alias("text_key"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(model, dropout, seed)
        for batch in batches:
            text_keys = batch.column("text_key").to_numpy().view(np.uint64)
            for start, stop, data, offsets in text_slices(batch.column("text")):
                whole = data.tobytes()
                raw = [whole[a:b] for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
                tokens, counts = encoder.encode([t.decode("utf-8", "replace") for t in raw], text_keys[start:stop])
                ends = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
                same = [a == b for a, b in zip(encoder.decode(tokens, counts), raw, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(start, stop - start),
                        pa.ListArray.from_arrays(pa.array(ends), pa.array(tokens)),
                        pa.array(counts),
                        pa.array(same),
                    ],
                    ["doc_id", "token_ids", "n_tokens", "lossless"],
                )

    return rows.mapInArrow(
        encode, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, token_ids array<int>, n_tokens long, lossless boolean"
    )


def decode_texts(encoded: DataFrame, model: SubwordModel, id_col: str = "doc_id", tokens_col: str = "token_ids") -> DataFrame:
    """Texts (``doc_id``, ``text``) of rows of subword ids; null ids give a null text."""
    rows = encoded.select(F.col(id_col).alias("doc_id"), F.col(tokens_col).alias("token_ids"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(model, 0.0, 0)
        for batch in batches:
            lists = [None if x is None else np.array(x, np.int64) for x in batch.column("token_ids").to_pylist()]
            texts = [None if x is None else encoder.decode(x, np.array([len(x)]))[0].decode("utf-8", "replace") for x in lists]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"])

    return rows.mapInArrow(decode, T.StructType([rows.schema["doc_id"], T.StructField("text", T.StringType())]))
