"""Stub of an exported transformer: an ONNX graph that only looks up WordPiece embeddings.

The graph is small enough to encode its protobuf fields by hand.
"""

from pathlib import Path

import numpy as np

_FLOAT, _INT64 = 1, 7


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value % 128 + 128]) + _encode_varint(value // 128)
    )


def _encode_message(*fields: tuple[int, int | str | bytes]) -> bytes:
    encoded = b""
    for field_number, value in fields:
        if isinstance(value, int):
            encoded += _encode_varint(field_number << 3) + _encode_varint(value)
        else:
            payload = value.encode() if isinstance(value, str) else value
            encoded += (
                _encode_varint(field_number << 3 | 2)
                + _encode_varint(len(payload))
                + payload
            )
    return encoded


def _encode_value_info(name: str, elem_type: int) -> bytes:
    return _encode_message(
        (1, name), (2, _encode_message((1, _encode_message((1, elem_type)))))
    )


def export_model(model_dir: Path, token_embeddings: dict[str, list[float]]) -> None:
    """Write ``model.onnx`` and ``tokenizer.json``. The first piece stands for unknown words."""
    from tokenizers import Tokenizer, models, pre_tokenizers

    vocab = {token: i for i, token in enumerate(token_embeddings)}
    tokenizer = Tokenizer(
        models.WordPiece(vocab, unk_token=next(iter(token_embeddings)))
    )
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    tokenizer.save(str(model_dir / "tokenizer.json"))

    embeddings = np.array(list(token_embeddings.values()), "<f4")
    dim_fields = [(1, size) for size in embeddings.shape]
    initializer = _encode_message(
        *dim_fields, (2, _FLOAT), (8, "table"), (9, embeddings.tobytes())
    )
    graph = _encode_message(
        (
            1,
            _encode_message(
                (1, "table"), (1, "input_ids"), (2, "states"), (4, "Gather")
            ),
        ),
        (2, "lookup"),
        (5, initializer),
        (11, _encode_value_info("input_ids", _INT64)),
        (11, _encode_value_info("attention_mask", _INT64)),
        (12, _encode_value_info("states", _FLOAT)),
    )
    (model_dir / "model.onnx").write_bytes(
        _encode_message((1, 8), (7, graph), (8, _encode_message((2, 13))))
    )
