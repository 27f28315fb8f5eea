"""Column expressions: all JVM-side, so they stay inside whole-stage code generation."""

from radiolake.functions.text import (
    bytes_to_signed_text,
    decoded_origin,
    last_segment,
    path_key,
)
from radiolake.functions.labels import finding_truth, finding_value_int, label_vector
from radiolake.functions.math import sigmoid

__all__ = [
    "bytes_to_signed_text",
    "decoded_origin",
    "finding_truth",
    "finding_value_int",
    "label_vector",
    "last_segment",
    "sigmoid",
]
