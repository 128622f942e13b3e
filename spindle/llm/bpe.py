"""Byte-pair encoding as a streaming transducer, and an incremental decoder.

A merge list encodes a text one way only, and an encoding is right exactly when
every two neighbouring tokens are: encoding their joined text gives the two back.
So each prefix of a piece has one last token, found among the vocabulary entries
that end there, and the encodings of all prefixes form a tree.  No later token
can begin further back than the longest vocabulary entry: that length is the
sufficient lookahead.  A token is emitted once all prefixes inside the lookahead
agree on it, and what lies before is forgotten.  Memory is bounded by the
lookahead and the undecided tokens, however long a piece is.

Vocabularies are read from JSON tokenizer files; nothing is trained here.
"""

from __future__ import annotations

import hashlib
import json
import os
import unicodedata
from collections.abc import Iterable, Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

#: Pieces whose encoding a task remembers; the memory is emptied when full.
REMEMBERED_PIECES = 100_000
REMEMBERED_PAIRS = 200_000
#: Token ids that a task gathers before it passes rows on.
ROWS_TOKENS = 500_000
#: Characters of text that are normalized at a time, up to the next white space.
STRETCH = 1 << 20
NEVER = 1 << 60
#: Prefix length -> its last token and where that begins, or None where no token fits.
Prefixes = dict[int, tuple[int, int] | None]


def byte_alphabet() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves; the others take the code points from 256 on.
    """
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in plain else next(spare)) for b in range(256)]


class MergeTransducer:
    """Encode sequences of base symbols with a merge list."""

    def __init__(self, vocabulary: dict[str, int], merges: Iterable[tuple[str, str]]):
        self.names = {i: text for text, i in vocabulary.items()}
        self.rank: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int]] = {}
        self.born: dict[int, int] = {}
        symbols: dict[int, tuple[int, ...]] = {}
        for rank, (a, b) in enumerate(merges):
            left, right = vocabulary[a], vocabulary[b]
            made = vocabulary[a + b]
            self.rank[left, right] = rank
            if made not in self.parts:
                self.parts[made], self.born[made] = (left, right), rank
                symbols[made] = symbols.get(left, (left,)) + symbols.get(right, (right,))
        #: From the last symbol backwards: the tokens that end with it, found by walking a trie.
        self.ending: dict = {}
        for token in self.names:
            node = self.ending
            for symbol in reversed(symbols.get(token, (token,))):
                node = node.setdefault(symbol, {})
            node[None] = token
        self.lookahead = max(map(len, symbols.values()), default=1)
        self._fits: dict[tuple[int, int], bool] = {}

    def fits(self, a: int, b: int) -> bool:
        """Whether no merge ever joins the end of token ``a`` with the start of token ``b``.

        Undo the merges that made both, latest first.  Two parts that face each other would have merged,
        had their own rule come before the rules that took them up; of equal rules the left one goes first.
        """
        known = self._fits.get((a, b))
        if known is not None:
            return known
        key, until_a, until_b, ok = (a, b), NEVER, NEVER, True
        while True:
            rank = self.rank.get((a, b), NEVER)
            if rank < until_a and rank <= until_b and rank < NEVER:
                ok = False
                break
            born_a, born_b = self.born.get(a, -1), self.born.get(b, -1)
            if born_a < 0 and born_b < 0:
                break
            # of equal rules the right one ran last, so it is undone first
            if born_a > born_b:
                until_a, a = born_a, self.parts[a][1]
            else:
                until_b, b = born_b, self.parts[b][0]
        if len(self._fits) >= REMEMBERED_PAIRS:
            self._fits.clear()
        self._fits[key] = ok
        return ok

    def _ending_at(self, end: int, window: list[int], gone: int) -> list[tuple[int, int]]:
        """Tokens that the symbols up to ``end`` end with, and where each begins; the longest last."""
        node, found, begin = self.ending, [], end
        for symbol in window[end - gone - 1 :: -1]:
            node = node.get(symbol)
            if node is None:
                break
            begin -= 1
            if None in node:
                found.append((node[None], begin))
        return found

    def _find(self, end: int, window: list[int], gone: int, last: Prefixes) -> None:
        """Note in ``last`` the last token of the prefix up to ``end``.

        Of the shorter prefixes it works out only those that a possible token would follow.
        """
        waiting = [(end, self._ending_at(end, window, gone))]
        while waiting:
            at, tokens = waiting[-1]
            found = None
            while tokens and not found:
                token, begin = tokens[-1]
                if begin and begin not in last:
                    waiting.append((begin, self._ending_at(begin, window, gone)))
                    break
                tokens.pop()
                if not begin or (last[begin] and self.fits(last[begin][0], token)):
                    found = token, begin
            else:
                last[at] = found
                waiting.pop()

    def stream(self, symbols: Iterable[int]) -> Iterator[int]:
        """Yield the tokens of a piece as soon as no further symbol can change them."""
        symbols = iter(symbols)
        window: list[int] = []  # the symbols of the undecided tokens
        last: Prefixes = {}
        done = n = 0
        while more := list(islice(symbols, self.lookahead)):
            window += more
            n += len(more)
            if n - done >= 4 * self.lookahead and len(more) == self.lookahead:
                for end in range(n - self.lookahead + 1, n + 1):
                    if end not in last:
                        self._find(end, window, done, last)
                stable = self._agreed(last, n, done)
                yield from self._path(last, stable, done)
                del window[: stable - done]
                done = stable
                last = {k: v for k, v in last.items() if k >= done}
        if n > done:
            if n not in last:
                self._find(n, window, done, last)
            yield from self._path(last, n, done)

    def _agreed(self, last: Prefixes, n: int, done: int) -> int:
        """The furthest token end that the encodings of all prefixes within the lookahead share."""
        ends = {k for k in range(n - self.lookahead + 1, n + 1) if last[k]}
        while len(ends) > 1:
            furthest = max(ends)
            ends.remove(furthest)
            ends.add(max(done, last[furthest][1]))
        return ends.pop()

    @staticmethod
    def _path(last: Prefixes, end: int, done: int) -> list[int]:
        path = []
        while end > done:
            token, end = last[end]
            path.append(token)
        return path[::-1]


class WordTokenizer:
    """A tokenizer file with lower-cased words and a word-end mark: text to ids, and ids to text."""

    PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        self.end = model["end_of_word_suffix"]
        self.vocabulary: dict[str, int] = model["vocab"]
        self.transducer = MergeTransducer(self.vocabulary, [tuple(m) for m in model["merges"]])
        self.alphabet = byte_alphabet()
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.names = self.transducer.names | {i: text for text, i in self.special.items()}
        self._split = regex.compile("|".join(map(regex.escape, self.special)) or r"(?!)")
        self._pieces: dict[str, str] = {}
        #: The symbol of each byte inside a word, and at its end.
        self._inside, self._final = (
            {b: self.vocabulary[c + end] for b, c in enumerate(self.alphabet) if c + end in self.vocabulary} for end in ("", self.end)
        )

    def _symbols(self, piece: str) -> Iterator[int]:
        data = piece.encode()
        return chain(map(self._inside.__getitem__, data[:-1]), (self._final[data[-1]],))

    def _encoded(self, piece: str) -> str:
        """The decimal ids of a piece, joined by spaces."""
        found = " ".join(map(str, self.transducer.stream(self._symbols(piece))))
        if len(piece) <= 64:
            if len(self._pieces) >= REMEMBERED_PIECES:
                self._pieces.clear()
            self._pieces[piece] = found
        return found

    @staticmethod
    def _stretches(text: str) -> Iterator[str]:
        """Cut a long text before white space, where neither normalization nor pieces reach across."""
        begin = 0
        while len(text) - begin > STRETCH:
            cut = regex.compile(r"\s").search(text, begin + STRETCH)
            if not cut:
                break
            yield text[begin : cut.start()]
            begin = cut.start()
        yield text[begin:] if begin else text

    def stream(self, text: str) -> Iterator[list[str]]:
        """Encoded pieces of a text, a stretch at a time: the ids of each, joined by spaces."""
        begin = 0
        while True:
            mark = self._split.search(text, begin)
            for stretch in self._stretches(text[begin : mark.start() if mark else len(text)] if mark or begin else text):
                # one character at a time has no final sigma
                plain = unicodedata.normalize("NFC", stretch).replace("Σ", "σ").lower()
                known = self._pieces
                yield [known.get(p) or self._encoded(p) for p in self.PIECES.findall(plain)]
            if not mark:
                return
            yield [str(self.special[mark[0]])]
            begin = mark.end()

    def encode(self, text: str | None) -> list[int]:
        """Token ids of a text; none for a null or empty one."""
        return [int(i) for pieces in self.stream(text or "") for ids in pieces for i in ids.split()]

    def decode(self, ids: Iterable[int]) -> str:
        """Names of the tokens joined by spaces, as this kind of file without a decoder defines it."""
        return Decoder(self).feed(map(str, ids))

    def read_words(self, ids: Iterable[int]) -> Iterator[str]:
        """Plain words, a token at a time: bytes wait until they complete a character, words until their end."""
        byte_of = {c: b for b, c in enumerate(self.alphabet)}
        waiting = bytearray()
        for i in ids:
            name = self.names[i]
            if name in self.special:
                yield name
                continue
            ends = name.endswith(self.end)
            waiting += bytes(byte_of[c] for c in (name[: -len(self.end)] if ends else name))
            if ends:
                yield waiting.decode("utf-8", "replace")
                waiting.clear()
        if waiting:
            yield waiting.decode("utf-8", "replace")


class Decoder:
    """Turn printed ids back into text, some at a time; all it remembers is whether text came before."""

    def __init__(self, tokenizer: WordTokenizer):
        self._names = {str(i): name for i, name in tokenizer.names.items()}
        self.restart()

    def restart(self) -> None:
        """Begin a new text."""
        self._gap = ""

    def feed(self, ids: Iterable[str]) -> str:
        """The text that the next ids add."""
        text = " ".join(map(self._names.__getitem__, ids))
        if text:
            text, self._gap = self._gap + text, " "
        return text


def tokenizer_path(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """A tokenizer file in ``folder``, or in the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encode_documents(docs: DataFrame, path: str, with_ids: bool = False) -> DataFrame:
    """Encode the whole ``text`` of every row and decode the result again.

    Returns ``doc_id``, ``n_tokens``, ``ids_sha256`` (of decimal ids joined by one space) and
    ``decoded_sha256`` (of the decoded text); ``with_ids`` adds the ids as an array.  Null and empty
    texts have no tokens.  Repeated rows each come back; other columns are left out.  ``path`` must
    be readable on every executor.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = WordTokenizer(path)
        decoder = Decoder(tokenizer)

        def digest(text: str, kept: list[np.ndarray]) -> tuple[int, str, str]:
            n, ids_hash, text_hash = 0, hashlib.sha256(), hashlib.sha256()
            decoder.restart()
            for pieces in tokenizer.stream(text):
                if not pieces:
                    continue
                ids = " ".join(pieces)
                ids_hash.update((b" " if n else b"") + ids.encode())
                printed = ids.split(" ")
                text_hash.update(decoder.feed(printed).encode())
                n += len(printed)
                if with_ids:
                    kept.append(np.fromstring(ids, np.int32, sep=" "))
            return n, ids_hash.hexdigest(), text_hash.hexdigest()

        def packed(doc_ids: pa.Array, rows: list[tuple[int, str, str]], kept: list[np.ndarray]) -> pa.RecordBatch:
            n, ids, texts = zip(*rows)
            columns = {"doc_id": doc_ids, "n_tokens": pa.array(n, pa.int64()),
                       "ids_sha256": pa.array(ids, pa.string()), "decoded_sha256": pa.array(texts, pa.string())}
            if with_ids:
                ends = pa.array(np.cumsum([0, *n]), pa.int32())
                columns["ids"] = pa.ListArray.from_arrays(ends, pa.array(np.concatenate([np.zeros(0, np.int32), *kept])))
            return pa.RecordBatch.from_pydict(columns)

        for batch in batches:
            rows, kept, first, waiting = [], [], 0, 0
            for at, text in enumerate(batch["text"], 1):
                rows.append(digest(text.as_py() or "", kept))
                waiting += rows[-1][0]
                if waiting >= ROWS_TOKENS or at == len(batch):
                    yield packed(batch["doc_id"].slice(first, at - first), rows, kept)
                    rows, kept, first, waiting = [], [], at, 0

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return docs.select("doc_id", "text").mapInArrow(run, schema + ", ids array<int>" * with_ids)
