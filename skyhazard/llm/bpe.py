"""BPE encoding and decoding with a published byte-level vocabulary, given as a ``tokenizer.json``.

Texts are cut at white space into *stretches*, and a task encodes each distinct stretch once. The file's own
normaliser and word splitter are run by the ``tokenizers`` library, because their results depend on its Unicode
tables. It is given no vocabulary: merging (see ``merge_trees``) and decoding happen here.
"""

import json
import os
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from skyhazard.llm.merge_trees import MergeTable
from skyhazard.llm.texts import iter_blocks, releasing, encode_utf8

# A task clears its cache of chunks and their tokens once it exceeds this size.
MAX_MEMO_BYTES = 32 * 2**20

# Byte-level vocabularies map printable bytes to their Latin-1 characters and all others to U+0100 onward.
_UNPRINTABLE = [
    byte for byte in range(256) if not chr(byte).isprintable() or byte == ord(" ")
]
_BYTE_CHARACTERS = [
    chr(256 + _UNPRINTABLE.index(byte) if byte in _UNPRINTABLE else byte)
    for byte in range(256)
]
_WORD_END = re.compile(rb"(?<=[!-~])(?=\s)")


class Vocabulary:
    """Lookup tables for a byte-level BPE tokenizer, loaded once and serialised with the tasks."""

    def __init__(self, path: str) -> None:
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        model = config["model"]
        _validate_tokenizer_config(config)
        vocab = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self.merges = MergeTable.of(
            [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs]
        )
        self.special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        special_pattern = "|".join(
            map(re.escape, sorted(self.special, key=len, reverse=True))
        )
        self._around_special = re.compile(f"({special_pattern or '(?!)'})")

        empty_vocab_config = {
            "added_tokens": [],
            "model": {**model, "vocab": {}, "merges": []},
        }
        tokenizer = Tokenizer.from_str(json.dumps(config | empty_vocab_config))
        self._normaliser = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._drops_space = not self._words(" \n")

        # Token ids indexed by each byte's code point: row 0 within a word, row 1 at the end of a word.
        self._symbol_ids = np.zeros((2, 256 + len(_UNPRINTABLE)), np.int64)
        for character in _BYTE_CHARACTERS:
            self._symbol_ids[:, ord(character)] = (
                vocab[character],
                vocab[character + suffix],
            )

        self._restores_bytes = config["decoder"] is not None
        to_latin1 = {
            ord(character): byte for byte, character in enumerate(_BYTE_CHARACTERS)
        }
        id_to_bytes = {
            token_id: (
                token.translate(to_latin1).encode("latin-1")
                if self._restores_bytes
                else token.encode()
            )
            for token, token_id in vocab.items()
        } | {token_id: token.encode() for token, token_id in self.special.items()}
        self._spellings = pa.array(
            [id_to_bytes.get(token_id) for token_id in range(max(id_to_bytes) + 1)],
            pa.binary(),
        )

    def stretches(self, text: bytes) -> list[bytes]:
        """Split text into chunks at boundaries that no token can span."""
        return text.split() if self._drops_space else _WORD_END.split(text)

    def encode_stretches(self, stretches: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all chunks and the end offset of each chunk."""
        words, end_offsets, special_ids = [], [], {}
        for chunk in stretches:
            for part in self._around_special.split(chunk.decode(errors="replace")):
                if part in self.special:
                    # Use a single-symbol placeholder word for the special token; its id is set below.
                    special_ids[len(words)] = self.special[part]
                    words.append(_BYTE_CHARACTERS[0])
                else:
                    words += self._words(part)
            end_offsets.append(len(words))
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        last_indices = np.cumsum(lengths) - 1
        symbols = self._symbol_ids[0, code_points]
        symbols[last_indices] = self._symbol_ids[1, code_points[last_indices]]
        symbols[last_indices[list(special_ids)]] = list(special_ids.values())
        tokens, counts = self.merges.merge_words(symbols, lengths)
        return tokens.astype(np.int32), _offsets_from_counts(counts)[end_offsets]

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text. If no decoder is configured, join the tokens with spaces."""
        ids = token_ids.flatten().fill_null(-1).to_numpy()
        tokens = self._spellings.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._spellings)))
        )
        valid_offsets = _offsets_from_counts(
            tokens.is_valid().to_numpy(zero_copy_only=False)
        )
        token_lists = pa.ListArray.from_arrays(
            valid_offsets[_offsets_from_counts(token_ids.value_lengths().fill_null(0))],
            tokens.drop_null(),
        )
        joined = pc.binary_join(token_lists, b"" if self._restores_bytes else b" ")
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )

    def _words(self, text: str) -> list[str]:
        normalised = (
            text if self._normaliser is None else self._normaliser.normalize_str(text)
        )
        return [word for word, _ in self._splitter.pre_tokenize_str(normalised)]


class Encoder:
    """Encodes batches of texts, caching the token ids of previously seen chunks."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        self._forget()

    def encode(self, texts: list[bytes]) -> pa.ListArray:
        """Return the token ids for each text."""
        if (
            self._known.nbytes + self._starts.nbytes + self._tokens.nbytes
            > MAX_MEMO_BYTES
        ):
            self._forget()
        chunks_per_text = [
            pa.array(self._vocabulary.stretches(text), pa.binary()) for text in texts
        ]
        dict_encoded = pa.concat_arrays(chunks_per_text).dictionary_encode()
        slots = self._slots(dict_encoded.dictionary)[dict_encoded.indices.to_numpy()]

        starts = self._starts[slots]
        counts = self._starts[slots + 1] - starts
        offsets = _offsets_from_counts(counts)
        tokens = self._tokens[
            np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])
        ]
        return pa.ListArray.from_arrays(
            offsets[_offsets_from_counts([len(chunks) for chunks in chunks_per_text])],
            tokens,
        )

    def _slots(self, unique_chunks: pa.Array) -> np.ndarray:
        """Return the cache slot of each chunk, encoding and caching any that are missing."""
        matches = pc.index_in(self._known, unique_chunks)
        slots = np.full(len(unique_chunks), -1)
        slots[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        cache_misses = unique_chunks.filter(slots < 0)
        slots[slots < 0] = len(self._known) + np.arange(len(cache_misses))

        tokens, end_offsets = self._vocabulary.encode_stretches(
            cache_misses.to_pylist()
        )
        self._known = pa.concat_arrays([self._known, cache_misses])
        self._starts = np.concatenate([self._starts, len(self._tokens) + end_offsets])
        self._tokens = np.concatenate([self._tokens, tokens])
        return slots

    def _forget(self) -> None:
        self._known = pa.array([], pa.binary())
        self._starts, self._tokens = np.zeros(1, np.int64), np.zeros(0, np.int32)


def read_vocabulary(path: str | None = None) -> Vocabulary:
    """The vocabulary in a file, by default ``word_bpe_49k.json`` in the folder that ``TOKENIZER_DIR`` names."""
    return Vocabulary(
        path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )


def encode_documents(
    docs: DataFrame, vocabulary: Vocabulary, decode: bool = False
) -> DataFrame:
    """Add or replace ``token_ids`` and ``n_tokens``, plus the ``decoded`` text if ``decode`` is set.

    Each row is encoded independently, without truncation or a shuffle. Null text is treated as empty and yields
    no tokens. Special tokens in the text are recognised, but none are added.
    """

    @releasing
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(vocabulary)
        for batch in batches:
            for block in iter_blocks(batch):
                ids = encoder.encode(block)
                decoded = (
                    vocabulary.decode(ids)
                    if decode
                    else pa.nulls(len(ids), pa.string())
                )
                yield pa.StructArray.from_arrays([ids, decoded], ["ids", "decoded"])

    result = F.arrow_udf(encode, "struct<ids: array<int>, decoded: string>")(
        encode_utf8(docs["text"])
    )
    columns = {
        "token_ids": result["ids"],
        "n_tokens": F.size(result["ids"]).cast("long"),
    }
    return docs.withColumns(
        {**columns, "decoded": result["decoded"]} if decode else columns
    )


def decode_documents(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add or replace the ``decoded`` text of ``token_ids``. Null and unknown ids are skipped; a null array gives ''."""

    def decode(token_ids: pa.Array) -> pa.Array:
        return vocabulary.decode(token_ids)

    return docs.withColumn("decoded", F.arrow_udf(decode, "string")(docs["token_ids"]))


def _offsets_from_counts(counts: np.ndarray | pa.Array | list[int]) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def _validate_tokenizer_config(config: dict) -> None:
    """Raise ``ValueError`` for options that would make the output differ from the reference tokenizer."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    last_pre_tokenizer = pre_tokenizer.get("pretokenizers", [pre_tokenizer])[-1]
    unsupported = {
        "a model other than BPE": model["type"] != "BPE",
        "words that are not split into bytes": last_pre_tokenizer.get("type")
        != "ByteLevel",
        "add_prefix_space": last_pre_tokenizer.get("add_prefix_space"),
        "a decoder other than ByteLevel": config["decoder"]
        and config["decoder"]["type"] != "ByteLevel",
        **{
            option: model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        },
        **{
            f"added tokens with {option}": any(
                token[option] for token in config["added_tokens"]
            )
            for option in ("single_word", "lstrip", "rstrip", "normalized")
        },
        "added tokens with white space": any(
            re.search(r"\s", token["content"]) for token in config["added_tokens"]
        ),
    }
    if violations := [name for name, present in unsupported.items() if present]:
        raise ValueError(f"unsupported tokenizer: {', '.join(violations)}")
