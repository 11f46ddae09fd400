"""Token ids of words and texts by the tokenizer files of the installed libraries.

Both tokenizers treat the words of a text independently, so each worker encodes a word
once and looks it up afterwards. Results equal those of encoding the whole text.
"""

from __future__ import annotations

import hashlib
import operator
import os
from collections.abc import Iterator

import numpy as np

# Words a worker remembers before it starts afresh; bounds its memory.
WORDS_KEPT = 300_000
# The tokenizer's own records of an encoding take kilobytes a word.
ENCODED_AT_ONCE = 5_000


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Location of a tokenizer file in ``folder``, by default the one named by TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_model(path: str) -> tuple[bytes, str]:
    """A tokenizer file's bytes and their SHA-256, which names the tokenizer's version."""
    with open(path, "rb") as file:
        model = file.read()
    return model, hashlib.sha256(model).hexdigest()


class PieceCounter:
    """Counts tokens as a sentencepiece model gives them, without begin and end tokens."""

    def __init__(self, model: bytes):
        import sentencepiece

        self._encoder = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = (self._encoder.id_to_piece(i) for i in range(self._encoder.get_piece_size()))
        # A piece that goes on after a space would tie words together.
        self._by_word = not any("▁" in piece.lstrip("▁") for piece in pieces)
        self._known: dict[str, int] = {}

    def counts(self, texts: list[str]) -> list[int]:
        """The number of tokens of each text."""
        if len(self._known) > WORDS_KEPT:
            self._known.clear()
        split = [text.split(" ") if text and self._is_plain(text) else [] for text in texts]
        missing = list({word for words in split for word in words if word not in self._known})
        self._known.update(zip(missing, map(len, self._encoder.encode(missing, num_threads=1)), strict=True))
        return [
            sum(map(self._known.__getitem__, words)) if words else len(self._encoder.encode(text))
            for words, text in zip(split, texts, strict=True)
        ]

    def _is_plain(self, text: str) -> bool:
        # Runs of spaces have tokens of their own.
        return self._by_word and "  " not in text and text[0] != " " and text[-1] != " "


class WordEncoder:
    """Token ids by a ``tokenizers`` file that lowers case, drops white space and parts letters from punctuation.

    No special tokens are added.
    """

    def __init__(self, model: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self._encoder = Tokenizer.from_str(model.decode())
        self._id_bytes = [i.to_bytes(4, "little") for i in range(self._encoder.get_vocab_size())]
        # The model sees each byte of a text as a letter.
        as_letters = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self._as_bytes = {point: as_letters(chr(point))[0][0] for point in range(0x80, 0x100)}
        self._words: dict[bytes, bytes] = {}
        self._stems: dict[str, bytes] = {}

    def ids(self, texts: list[bytes]) -> Iterator[np.ndarray]:
        """The token ids of each text."""
        split = [text.split() for text in texts]
        if len(self._words) > WORDS_KEPT:
            self._words.clear()
        if len(self._stems) > WORDS_KEPT:
            self._stems.clear()
        self._learn(set().union(*split).difference(self._words))
        for words in split:
            yield np.frombuffer(b"".join(map(self._words.__getitem__, words)), "<u4")

    def _learn(self, words: set[bytes]) -> None:
        # "Stem," and "stem." share the ids of "stem": letters and the marks after them are separate tokens.
        known, stems, marks, new, others = self._stems, [], [], set(), {""}
        for text in b" ".join(words).decode().split(" ") if words else ():
            stem, mark = text.rstrip(".,"), ""
            if stem.isalpha() and (stem.isascii() or max(stem) < "\u0100"):  # where lower case is one letter for one
                if len(stem) < len(text):
                    mark = text[len(stem) :]
                    others.add(mark)
                stem = stem.lower()
                if stem not in known:
                    new.add(stem)
            else:
                stem = text
                others.add(text)
            stems.append(stem)
            marks.append(mark)
        self._learn_stems(list(new))
        missing = [text for text in others if text not in self._stems]
        for at in range(0, len(missing), ENCODED_AT_ONCE):
            some = missing[at : at + ENCODED_AT_ONCE]
            found = self._encoder.encode_batch_fast(some, add_special_tokens=False)
            self._stems.update((text, np.array(x.ids, "<u4").tobytes()) for text, x in zip(some, found, strict=True))
        ids = map(operator.add, map(known.__getitem__, stems), map(known.__getitem__, marks))
        self._words.update(zip(words, ids, strict=True))

    def _learn_stems(self, stems: list[str]) -> None:
        # A word of lower-case letters is a single piece to the tokenizer's model, which is asked directly.
        tokenize, ids = self._encoder.model.tokenize, self._id_bytes
        for stem in stems:
            letters = stem if stem.isascii() else stem.translate(self._as_bytes)
            self._stems[stem] = b"".join([ids[token.id] for token in tokenize(letters)])
