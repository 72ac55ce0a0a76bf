"""Token ids of texts by the vocabulary files of public tokenizers.

The libraries spend most of their time on set-up for each call and on merging
the same words again. A ``Vocabulary`` therefore cuts a text where no token can
cross, lets the library encode each distinct piece once, and remembers its ids.
Files whose rules it does not know are given whole texts.
"""

from __future__ import annotations

import base64
import hashlib
import json
import os
import re
from collections.abc import Callable

import numpy as np

# Characters with the Unicode property White_Space.
WHITE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

# Pieces of a text that the byte-level split pattern never looks across: a run
# of other characters with one blank before it, and the white space in between
# up to the last character before such a run.
SPACED_PIECES = re.compile(f" ?[^{WHITE}]+|[{WHITE}]+(?![^{WHITE}])|[{WHITE}]+")

# The split pattern that belongs to the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

REMEMBERED_PIECES = 250_000
LONGEST_REMEMBERED = 48

# Symbols that may follow a word. None of them ends a special string such as <|endoftext|>.
CLOSING_SYMBOLS = ",.;:!?)#*$%&"


def _byte_symbols() -> dict[int, int]:
    """The character by which byte-level vocabularies write each byte: itself if printable, else the next from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    return {byte: 256 + n for n, byte in enumerate(sorted({*range(256)} - printable))}


BYTE_SYMBOLS = _byte_symbols()


class _PieceIds(dict):
    """Little-endian unsigned 32-bit ids by piece, encoded when first asked for."""

    def __init__(self, encode: Callable):
        super().__init__()
        self.encode = encode

    def __missing__(self, piece):
        # No token spans a letter and the symbols after it.
        stem = piece.rstrip(CLOSING_SYMBOLS if isinstance(piece, str) else CLOSING_SYMBOLS.encode())
        if len(stem) < len(piece) and stem[-1:].isascii() and stem[-1:].isalpha():
            return self[stem] + self[piece[len(stem) :]]
        ids = np.asarray(self.encode(piece), "<u4").tobytes()
        if len(self) < REMEMBERED_PIECES and len(piece) <= LONGEST_REMEMBERED:
            self[piece] = ids
        return ids


class Vocabulary:
    """Encodes texts by the content of a ``.json``, ``.tiktoken`` or ``.model`` file.

    Special strings inside a text are handled as each library does by default:
    ``tokenizers`` gives their ids, the others treat them as ordinary text. No
    begin, end or other special token is added.
    """

    def __init__(self, name: str, content: bytes):
        self.kind = os.path.splitext(name)[1]
        if self.kind == ".json":
            self._load_tokenizers(content)
        elif self.kind == ".tiktoken":
            self._load_tiktoken(content)
        elif self.kind == ".model":
            import sentencepiece

            model = sentencepiece.SentencePieceProcessor(model_proto=content)
            self.ids = lambda text: np.asarray(model.encode(text, num_threads=1), "<u4").tobytes()
        else:
            raise ValueError(f"no tokenizer library known for {name}")

    def _load_tiktoken(self, content: bytes) -> None:
        import tiktoken

        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}
        self.encoding = tiktoken.Encoding(
            "from_file", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        pieces = _PieceIds(self.encoding.encode_ordinary)
        self.ids = lambda text: b"".join(map(pieces.__getitem__, SPACED_PIECES.findall(text)))

    def _load_tokenizers(self, content: bytes) -> None:
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
        rules = json.loads(content)
        tokenizer = Tokenizer.from_str(content.decode())
        tokenizer.no_truncation()
        tokenizer.no_padding()
        model = tokenizer.model
        specials = [token["content"] for token in rules["added_tokens"]]

        def whole(text: str) -> list[int]:
            return tokenizer.encode(text, add_special_tokens=False).ids

        split = rules["pre_tokenizer"] or {}
        steps = split.get("pretokenizers", [split])
        lowers = [step["type"] for step in (rules["normalizer"] or {}).get("normalizers", [])] == [
            "NFC",
            "Replace",
            "Lowercase",
        ]
        if steps[0].get("type") == "ByteLevel" and steps[0]["use_regex"] and not steps[0]["add_prefix_space"] and not rules["normalizer"]:

            def spaced(piece: str) -> list[int]:
                word = piece[1:] if piece[0] == " " else piece
                if word.isascii() and word.isalpha():  # such words reach the merges as they are
                    return [token.id for token in model.tokenize(piece.replace(" ", "Ġ"))]
                return whole(piece)

            pieces = _PieceIds(spaced)

            def ids(text: str) -> bytes:
                if any(special in text for special in specials):
                    return np.asarray(whole(text), "<u4").tobytes()
                return b"".join(map(pieces.__getitem__, SPACED_PIECES.findall(text)))

        elif lowers and steps[0].get("behavior") == "Removed" and steps[0].get("invert") and "\\s" in steps[0]["pattern"]["Regex"]:
            # White space is dropped and letters are lowered, so words stand alone.

            def word_ids(word: bytes) -> list[int]:
                lowered = word.decode().lower()
                if lowered.isalpha() and max(lowered) < "\u0250":  # Latin letters without combining marks
                    return [token.id for token in model.tokenize(lowered.encode().decode("latin-1").translate(BYTE_SYMBOLS))]
                return whole(word.decode())

            pieces = _PieceIds(word_ids)

            def ids(text: str) -> bytes:
                data = text.encode()
                if b"<" not in data:  # lowering could turn other text into a special string
                    data = data.lower()
                return b"".join(map(pieces.__getitem__, data.split()))

        else:

            def ids(text: str) -> bytes:
                return np.asarray(whole(text), "<u4").tobytes()

        self.ids = ids

    def decode(self, ids: bytes) -> bytes:
        """The raw bytes behind ``ids``; only rank files keep them."""
        return self.encoding.decode_bytes(np.frombuffer(ids, "<u4").tolist())


# The vocabulary last built in this process.
_BUILT: dict = {}


class VocabularyFile:
    """A vocabulary file read where the job starts and sent to the tasks by broadcast.

    These files hold a few megabytes. Each Python worker builds the vocabulary once.
    """

    def __init__(self, spark, path: str):
        with open(path, "rb") as file:
            content = file.read()
        self.name = os.path.basename(path)
        self.digest = hashlib.sha256(content).digest()
        self.content = spark.sparkContext.broadcast(content)

    def load(self) -> Vocabulary:
        key = (self.name, self.digest)
        if key not in _BUILT:
            _BUILT.clear()
            _BUILT[key] = Vocabulary(self.name, self.content.value)
        return _BUILT[key]


def vocabulary_path(file: str, folder: str | None = None) -> str:
    """``file`` in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], file)
