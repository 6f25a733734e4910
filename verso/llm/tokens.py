"""Tokenising whole blocks of text: each distinct word is encoded once per task."""

from __future__ import annotations

import os

import numpy as np

from verso.llm.arrays import Texts, Words, find_words, hash_words, ranges

_LETTER_OR_DIGIT = np.zeros(256, dtype=bool)
_LETTER_OR_DIGIT[0x30:0x3A] = _LETTER_OR_DIGIT[0x41:0x5B] = _LETTER_OR_DIGIT[0x61:0x7B] = True
_PUNCTUATION = np.zeros(256, dtype=bool)
_PUNCTUATION[list(b'.,;:!?%$#&*()"-|')] = True

# White space outside ASCII as (second, third) bytes after each lead byte; None: any.
_OTHER_SPACE = {
    0xC2: [(0x85, None), (0xA0, None)],
    0xE1: [(0x9A, 0x80)],
    0xE2: [*((0x80, x) for x in (*range(0x80, 0x8B), 0xA8, 0xA9, 0xAF)), (0x81, 0x9F)],
    0xE3: [(0x80, 0x80)],
}


def tokenizer_json(name: str, folder: str | None = None) -> str:
    """Text of a tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def _places(data: bytes, text: bytes) -> list[int]:
    """Where ``text`` starts in ``data``, overlaps included."""
    found, at = [], data.find(text)
    while at >= 0:
        found.append(at)
        at = data.find(text, at + 1)
    return found


def _not_by_words(block: Texts, special: list[bytes]) -> np.ndarray:
    """Indices of the documents that hold white space outside ASCII or the string of a special token."""
    padded = np.append(block.data, np.zeros(2, np.uint8))
    raw = block.data.tobytes()
    found = [np.array(_places(raw, text), dtype=np.int64) for text in special]
    for lead, tails in _OTHER_SPACE.items():
        at = np.flatnonzero(block.data == lead)
        second, third = padded[at + 1], padded[at + 2]
        for a, b in tails:
            found.append(at[(second == a) & (True if b is None else third == b)])
    return np.unique(np.searchsorted(block.offsets, np.concatenate(found), side="right") - 1)


class Encoder:
    """Encodes blocks of texts to token ids, each document followed by ``end_id``.

    Built inside a task from the tokenizer's JSON text, so executors need no file. The ids are
    those the tokenizer gives for the whole text. That holds for tokenizers that split before
    white space and between a word and the punctuation after it; ``spaces`` says whether white
    space counts. The string of a special token inside a text gives that token's id, as in a plain
    call of the tokenizer. At most ``cache_size`` words are remembered.
    """

    def __init__(self, json_text: str, end_id: int, spaces: bool, cache_size: int = 800_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(json_text)
        self._special = [t.content.encode() for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._end_id = end_id
        self._spaces = spaces
        self._known: dict[int, bytes] = {}
        self._cache_size = cache_size

    def _plain(self, pieces: list[str]) -> list[bytes]:
        found = self._tokenizer.encode_batch_fast(pieces, add_special_tokens=False)
        return [np.array(e.ids, dtype="<u4").tobytes() for e in found]

    def _encode_pieces(self, pieces: list[str]) -> list[bytes]:
        """Ids of each piece. Words of letters go in long strings, which the tokenizer encodes faster."""
        out: list[bytes] = [b""] * len(pieces)
        words, rest = [], []
        for i, p in enumerate(pieces):
            plain = p[1:].isalpha() and p[0] == " " if self._spaces else p.isalpha()
            (words if plain else rest).append(i)
        glue = "" if self._spaces else " "
        groups = [words[i : i + 100] for i in range(0, len(words), 100)]
        encoded = self._tokenizer.encode_batch(
            [glue.join([pieces[i] for i in g]) for g in groups], add_special_tokens=False
        )
        for group, e in zip(groups, encoded):
            of = np.array(e.word_ids, dtype=np.int64)
            starts = np.flatnonzero(np.diff(of, prepend=-1))
            if len(starts) != len(group):  # a word that the tokenizer splits further
                rest.extend(group)
                continue
            ids, ends = np.array(e.ids, dtype="<u4").tobytes(), [*(starts[1:] * 4).tolist(), len(of) * 4]
            at = 0
            for i, end in zip(group, ends):
                out[i] = ids[at:end]
                at = end
        for i, ids in zip(rest, self._plain([pieces[i] for i in rest])):
            out[i] = ids
        return out

    def _pieces(self, block: Texts) -> Words:
        """Words with the white space before them where that counts; punctuation that ends a word apart."""
        words = find_words(block)
        starts, ends = words.starts, words.ends
        body = ends.copy()
        left = np.flatnonzero(_PUNCTUATION[block.data[body - 1]])
        while len(left):
            body[left] -= 1
            left = left[body[left] > starts[left]]
            left = left[_PUNCTUATION[block.data[body[left] - 1]]]
        before, lead = block.data[body - 1], block.data[body - 2]
        latin = (lead == 0xC3) & (before >= 0x80) & (before != 0x97) & (before != 0xB7)
        stop = (body < ends) & (body > starts) & (_LETTER_OR_DIGIT[before] | latin & (body - starts > 1))
        last = np.where(stop, body, ends)
        heads = starts
        if self._spaces:
            heads = np.append(0, ends[:-1]) if len(ends) else ends
            firsts = words.first[:-1][words.counts > 0]
            heads[firsts] = block.offsets[:-1][words.counts > 0]
            doc_last = block.offsets[:-1].copy()
            doc_last[words.counts > 0] = ends[words.first[1:][words.counts > 0] - 1]
            tail = doc_last < block.offsets[1:]
            tail_starts, tail_ends = doc_last[tail], block.offsets[1:][tail]
        else:
            tail_starts = tail_ends = np.zeros(0, np.int64)
        all_starts = np.concatenate([heads, last[stop], tail_starts])
        all_ends = np.concatenate([last, ends[stop], tail_ends])
        order = np.argsort(all_starts, kind="stable")
        all_starts, all_ends = all_starts[order], all_ends[order]
        return Words(all_starts, all_ends, np.searchsorted(all_starts, block.offsets))

    def encode(self, block: Texts) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the block in order, and the offset of each document's first id."""
        pieces = self._pieces(block)
        hashes, first, which = np.unique(hash_words(block.data, pieces), return_index=True, return_inverse=True)
        if len(self._known) > self._cache_size:
            self._known.clear()
        known, keys = self._known, hashes.tolist()
        new = [i for i, k in enumerate(keys) if k not in known]
        raw = block.data.tobytes()
        spans = zip(pieces.starts[first[new]].tolist(), pieces.ends[first[new]].tolist()) if new else ()
        encoded = self._encode_pieces([raw[a:b].decode("utf-8") for a, b in spans])
        known.update(zip([keys[i] for i in new], encoded))
        values = [known[k] for k in keys]
        sizes = np.array([len(v) for v in values], dtype=np.int64) // 4
        pool = np.frombuffer(b"".join(values), dtype="<u4")
        counts = sizes[which]
        ids = pool[ranges((np.cumsum(sizes) - sizes)[which], counts)]
        piece_ends = np.append(0, np.cumsum(counts))
        return self._close(block, ids, piece_ends[pieces.first])

    def _close(self, block: Texts, ids: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encode anew, as a whole, the documents that words alone do not settle; put the end id after each document."""
        whole = _not_by_words(block, self._special)
        end = np.array([self._end_id], dtype="<u4")
        if not len(whole):
            return np.insert(ids, first[1:], end[0]), first + np.arange(len(first))
        docs = [ids[a:b] for a, b in zip(first[:-1], first[1:])]
        texts = [block.data[block.offsets[i] : block.offsets[i + 1]].tobytes().decode("utf-8") for i in whole]
        for i, found in zip(whole, self._plain(texts)):
            docs[i] = np.frombuffer(found, dtype="<u4")
        sizes = np.array([len(d) + 1 for d in docs])
        return np.concatenate([x for d in docs for x in (d, end)]), np.append(0, np.cumsum(sizes))
