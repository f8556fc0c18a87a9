"""Encode whole texts with a ``tokenizers`` vocabulary, encoding each distinct word once.

Both supported kinds of vocabulary (byte-level pairs, and pairs with word
ends) cut a text at white space before merging anything, so a text's ids are
the ids of its words in a row, each word taken with the space or line end
before it. Texts with longer runs of spaces are put together from words and
runs, and texts with other white space are encoded in one piece.
"""

from __future__ import annotations

import codecs
import os
import re
from array import array
from functools import lru_cache
from itertools import chain, repeat
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_WORDS = re.compile(r"[ \n]*[^ \n]+|[ \n]+").findall
_OTHER_SPACE = re.compile(r"[^\S \n]").search
_ANY_SPACE = re.compile(r"\s").search
CACHE_WORDS = 1_000_000
CACHED_LENGTH = 64
CHARACTERS_AT_ONCE = 1 << 22
FIRST = "\0"  # marks a text's first word, which has no space before it
BREAK = "\1"  # stands between words that are encoded together
MARKS = punctuation.replace("'", "")  # an apostrophe belongs to the letters after it
LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
DIGITS = "0123456789"
_PLAIN = re.compile(f"\n?[{LETTERS}{DIGITS}{re.escape(MARKS)}]+").fullmatch
_PARTS = re.compile(f" ?[{LETTERS}]+| ?[{DIGITS}]+| ?[{re.escape(MARKS)}]+|\n").findall
# How byte-level vocabularies write each byte: a printable one as itself, the others by the characters from 256 on.
_PRINTED = [*range(33, 127), *range(161, 173), *range(174, 256)]
_HIDDEN = [b for b in range(256) if b not in _PRINTED]
BYTES = "".join(chr(b) if b in _PRINTED else chr(256 + _HIDDEN.index(b)) for b in range(256))


class TextEncoder:
    """Ids of texts as little-endian unsigned 32-bit integers.

    ``definition`` is the vocabulary's JSON text. Names of special tokens that
    occur in a text are ordinary text. A million ``cached_words`` take about 200 MB.
    """

    def __init__(self, definition: str, cached_words: int = CACHE_WORDS):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._cached_words = cached_words
        self._forget()
        one, two = (np.frombuffer(self._encode([text])[0], "<u4") for text in (f" a {BREAK} a", f" a  {BREAK} a"))
        self._drops_space = np.array_equal(one, two)
        alone = self._encode([" a"])[0]
        self._break = np.frombuffer(self._encode([f" a {BREAK} a"])[0][len(alone):-len(alone)], "<u4")
        self._merge = self._tokenizer.model.tokenize
        self._cuts_marks = self._drops_space and self._learn_writing()
        self._cuts_kinds = not self._drops_space and self._learn_openings()

    def _forget(self) -> None:
        """Start without known words: each has a number, under which lie its first id's place and how many it has.

        The number of ids is -1 where a word's neighbours could change them.
        """
        self._words: dict[str, int] = {}
        self._ids = np.zeros(0, np.uint32)
        self._at = np.zeros(0, np.int64)
        self._sizes = np.zeros(0, np.int64)

    def _encode(self, texts: list[str]) -> list[bytes]:
        encoded = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array("I", e.ids).tobytes() for e in encoded]

    def _learn_writing(self) -> bool:
        """Note how the vocabulary writes each letter and mark before it merges them.

        True if that is all it does to letters with marks after them, besides cutting the two apart.
        """
        normalizer, splitter = self._tokenizer.normalizer, self._tokenizer.pre_tokenizer
        if normalizer is None or splitter is None:
            return False
        self._written = {ord(c): "".join(part for part, _ in splitter.pre_tokenize_str(normalizer.normalize_str(c)))
                         for c in LETTERS + MARKS}
        return self._encode([LETTERS + MARKS])[0] == self._merged(LETTERS) + self._merged(MARKS)

    def _learn_openings(self) -> bool:
        """Note which ids begin with a space or line end, so that words encoded in a row can be told apart.

        True if the vocabulary cuts letters, digits and marks apart and writes each byte as one character.
        """
        vocabulary = self._tokenizer.get_vocab()
        self._opens = np.zeros(max(vocabulary.values()) + 1, bool)
        self._opens[[i for token, i in vocabulary.items() if token[0] in (BYTES[ord(" ")], BYTES[ord("\n")])]] = True
        sample = [before + word for before in " \n" for word in (LETTERS, MARKS, DIGITS, f"a{MARKS}1a1{MARKS}a", *LETTERS, *MARKS)]
        return self._tokenizer.normalizer is None and self._cut_and_merged(sample).tobytes() == b"".join(self._encode(sample))

    def _cut_and_merged(self, words: list[str]) -> np.ndarray:
        """Ids of words in a row, each a space or line end and then Latin letters, digits and marks."""
        parts = "\t".join(_PARTS("".join(words))).encode()
        written = codecs.charmap_decode(parts, "strict", BYTES)[0].split(BYTES[ord("\t")])
        return np.array([token.id for part in written for token in self._merge(part)], np.uint32)

    def _merged(self, part: str) -> bytes:
        """Ids of letters, or of marks, merged as they are written."""
        return array("I", [token.id for token in self._merge(part.translate(self._written))]).tobytes()

    def _plain_words(self, words: list[str]) -> dict[str, bytes]:
        """Ids of those words that are Latin letters, or such letters and then marks: most words of most texts."""
        parts = {"": b""}
        out = {}
        for word in words:
            letters = word.rstrip(MARKS)
            if letters.isalpha() and (letters.isascii() or max(letters) <= LETTERS[-1]):
                marks = word[len(letters):]
                for part in (letters, marks):
                    if part not in parts:
                        parts[part] = self._merged(part)
                out[word] = parts[letters] + parts[marks]
        return out

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of words that each begin with white space and hold no ``BREAK``, many at a time."""
        out: list[bytes] = []
        gap = len(self._break)
        for first in range(0, len(words), 200):
            part = words[first:first + 200]
            joined = self._tokenizer.encode_batch_fast([f" {BREAK}".join(part)], add_special_tokens=False)[0].ids
            ids = np.array(joined, "<u4")
            ends = np.flatnonzero(ids == self._break[-1])
            if len(ends) != len(part) - 1:
                out += self._encode(part)
                continue
            data = ids.tobytes()
            starts = [0, *(4 * (ends + 1)).tolist()]
            stops = [*(4 * (ends + 1 - gap)).tolist(), len(data)]
            out += [data[a:b] for a, b in zip(starts, stops)]
        return out

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text; a null is an empty text."""
        out: list[bytes] = []
        part: list[str] = []
        size = 0
        for text in texts:
            part.append(text or "")
            size += len(part[-1])
            if size > CHARACTERS_AT_ONCE:
                out += self._encode_texts(part)
                part, size = [], 0
        return out + self._encode_texts(part)

    def _encode_texts(self, texts: list[str]) -> list[bytes]:
        if len(self._sizes) > self._cached_words:
            self._forget()
        if self._drops_space:
            lists = pc.ascii_split_whitespace(pa.array(texts, pa.large_string()))
            words = lists.flatten().to_numpy(zero_copy_only=False).tolist()
            bounds = lists.offsets.to_numpy()
        else:
            split = [(FIRST + text).replace("\n", " \n").split(" ") for text in texts]
            words = list(chain.from_iterable(split))
            bounds = np.cumsum([0, *map(len, split)])
        known = self._words
        numbers = np.fromiter(map(known.get, words, repeat(-1)), np.int64, len(words))
        missing = np.flatnonzero(numbers < 0)
        if len(missing):
            new = [words[i] for i in missing.tolist()]
            self._learn(list(dict.fromkeys(new)))
            numbers[missing] = np.fromiter(map(known.__getitem__, new), np.int64, len(new))
            for word in new:
                if len(word) > CACHED_LENGTH:
                    known.pop(word, None)

        # Lay out the ids of all texts at once: each word's ids, from where they lie among the known words'.
        sizes = self._sizes[numbers]
        counts = np.maximum(sizes, 0)
        ends = np.append(0, np.cumsum(counts))
        places = np.repeat(self._at[numbers] - ends[:-1], counts)
        places += np.arange(len(places))
        data = self._ids[places].tobytes()
        unclear = np.append(0, np.cumsum(sizes < 0))[bounds]
        stops = (4 * ends[bounds]).tolist()
        out = [data[a:b] for a, b in zip(stops, stops[1:])]
        whole = np.diff(unclear) > 0
        if not self._drops_space:
            whole |= np.fromiter((FIRST in text for text in texts), bool, len(texts))
        for i in np.flatnonzero(whole).tolist():
            out[i] = self._with_runs_of_space(texts[i])
        return out

    def _learn(self, words: list[str]) -> None:
        """Number new words and keep their ids."""
        ids, sizes = [self._ids], [self._sizes]
        rest = words
        if self._cuts_kinds:
            plain, rest = [], []
            for w in words:
                (plain if _PLAIN(w) else rest).append(w)
            words = plain + rest
            for first in range(0, len(plain), 1000):
                part = [w if w[0] == "\n" else " " + w for w in plain[first:first + 1000]]
                ids.append(self._cut_and_merged(part))
                sizes.append(np.diff(np.flatnonzero(self._opens[ids[-1]]), append=len(ids[-1])))
        fresh = self._plain_words(rest) if self._cuts_marks else {}
        others = [w for w in rest if w not in fresh]
        fresh.update(zip(others, self._spell(others)))
        found = [fresh[w] for w in rest]
        ids.append(np.frombuffer(b"".join(filter(None, found)), np.uint32))
        sizes.append(np.array([-1 if f is None else len(f) // 4 for f in found], np.int64))
        self._words.update(zip(words, range(len(self._sizes), len(self._sizes) + len(words))))
        self._ids, self._sizes = np.concatenate(ids), np.concatenate(sizes)
        counts = np.maximum(self._sizes, 0)
        self._at = np.cumsum(counts) - counts

    def _spell(self, words: list[str]) -> list[bytes | None]:
        """Ids of words as ``encode`` splits them; none where neighbours could change them."""
        if self._drops_space:
            written = [" " + w for w in words]
            unclear = [BREAK in w for w in words]
        else:
            written = [w[1:] if w[:1] == FIRST else w if w[:1] == "\n" else " " + w for w in words]
            # Without a space before it, a text's first word can't be encoded behind others.
            unclear = [w in ("", "\n") or bool(_ANY_SPACE(w, 1)) or FIRST in w[1:] or BREAK in w for w in words]
        batch = [i for i, (w, u) in enumerate(zip(written, unclear)) if not u and w[:1] in (" ", "\n")]
        alone = [i for i, (w, u) in enumerate(zip(written, unclear)) if not u and w[:1] not in (" ", "\n")]
        ids: list[bytes | None] = [None] * len(words)
        for chosen, encode in ((batch, self._encode_words), (alone, self._encode)):
            for i, found in zip(chosen, encode([written[i] for i in chosen])):
                ids[i] = found
        return ids

    def _with_runs_of_space(self, text: str) -> bytes:
        """The ids of one text, word by word if its only white space is spaces and line ends."""
        return self._encode([text])[0] if _OTHER_SPACE(text) else b"".join(self._encode(_WORDS(text)))


@lru_cache(maxsize=2)
def encoder_for(definition: str, cached_words: int = CACHE_WORDS) -> TextEncoder:
    """This process's encoder for a vocabulary, kept from task to task."""
    return TextEncoder(definition, cached_words)


def read_definition(path: str) -> str:
    """A vocabulary file's text, read where the job starts and sent along with its tasks."""
    with open(path, encoding="utf-8") as f:
        return f.read()
