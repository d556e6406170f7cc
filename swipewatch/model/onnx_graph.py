"""Minimal ONNX graph serializer. Fields are identified by their numbers in the ONNX protobuf schema."""

from collections.abc import Mapping, Sequence

import numpy as np

# Tensor element types and the ONNX-ML operator domain.
FLOAT, STRING, DOUBLE = 1, 8, 11
ML_DOMAIN = "ai.onnx.ml"

Attribute = int | str | Sequence[int] | Sequence[str] | np.ndarray


class Graph:
    """An ONNX graph builder over column tensors (one value per row). Add operators in execution order."""

    def __init__(self, name: str, inputs: Mapping[str, int]):
        self._fields = [
            (2, name),
            *(
                (11, _encode_value_info(column, elem_type))
                for column, elem_type in inputs.items()
            ),
        ]

    def constant(self, value: float) -> str:
        name = f"constant_{len(self._fields)}"
        self._fields.append((5, _encode_tensor(np.array([value]), name)))
        return name

    def apply(
        self, operator: str, *inputs: str, domain: str = "", **attributes: Attribute
    ) -> str:
        """Add an operator and return its output name. Array attributes are encoded as double tensors."""
        output = f"{operator}_{len(self._fields)}"
        attr_fields = (
            (5, _encode_attribute(name, value)) for name, value in attributes.items()
        )
        io_fields = *((1, name) for name in inputs), (2, output)
        self._fields.append(
            (1, _encode_message(*io_fields, (4, operator), *attr_fields, (7, domain)))
        )
        return output

    def to_file(self, output: str, elem_type: int) -> bytes:
        graph = _encode_message(
            *self._fields, (12, _encode_value_info(output, elem_type))
        )
        return _encode_message(
            (1, 8),
            (7, graph),
            (8, _encode_message((2, 17))),
            (8, _encode_message((1, ML_DOMAIN), (2, 3))),
        )


def _encode_attribute(name: str, value: Attribute) -> bytes:
    match value:
        case np.ndarray():
            attr_type = 4
            fields = [(5, _encode_tensor(value, name))]
        case int():
            attr_type, fields = 2, [(3, value)]
        case str():
            attr_type, fields = 3, [(4, value)]
        case [str(), *_]:
            attr_type = 8
            fields = [(9, item) for item in value]
        case _:
            attr_type = 7
            fields = [(8, b"".join(map(_encode_varint, value)))]
    return _encode_message((1, name), *fields, (20, attr_type))


def _encode_tensor(values: np.ndarray, name: str) -> bytes:
    return _encode_message(
        (1, len(values)), (2, DOUBLE), (8, name), (9, values.astype("<f8").tobytes())
    )


def _encode_value_info(name: str, elem_type: int) -> bytes:
    shape = _encode_message(
        (1, _encode_message((2, "rows"))), (1, _encode_message((1, 1)))
    )
    return _encode_message(
        (1, name),
        (2, _encode_message((1, _encode_message((1, elem_type), (2, shape))))),
    )


def _encode_message(*fields: tuple[int, int | str | bytes]) -> bytes:
    encoded = []
    for field_number, value in fields:
        if isinstance(value, int):
            encoded += [_encode_varint(field_number << 3), _encode_varint(value)]
        else:
            payload = value.encode() if isinstance(value, str) else value
            encoded += [
                _encode_varint(field_number << 3 | 2),
                _encode_varint(len(payload)),
                payload,
            ]
    return b"".join(encoded)


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _encode_varint(value >> 7)
    )
