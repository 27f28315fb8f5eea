"""The ONNX backbone path, with a one-node model written here byte by byte (made up for the test)."""

import tempfile

import numpy as np
import pytest

ort = pytest.importorskip("onnxruntime")


def _varint(n):
    out = bytearray()
    while True:
        b = n & 0x7F
        n >>= 7
        out.append(b | (0x80 if n else 0))
        if not n:
            return bytes(out)


def _field(num, value):
    if isinstance(value, int):
        return _varint(num << 3) + _varint(value)
    if isinstance(value, str):
        value = value.encode()
    return _varint((num << 3) | 2) + _varint(len(value)) + value


def _tensor_type(dims):
    shape = b"".join(_field(1, _field(2, d) if isinstance(d, str) else _field(1, d)) for d in dims)
    return _field(1, _field(1, 1) + _field(2, shape))  # elem_type FLOAT, shape


def _value_info(name, dims):
    return _field(1, name) + _field(2, _tensor_type(dims))


def _ints_attribute(name, values):
    # AttributeProto: name, repeated int64 ints, type INTS (7); wrapped as NodeProto field 5.
    return _field(5, _field(1, name) + b"".join(_field(8, v) for v in values) + _field(20, 7))


def average_pool_model(block: int, size: int) -> bytes:
    """ModelProto with X[N,3,size,size] -> AveragePool(block, stride block) -> Y."""
    node = _field(1, "X") + _field(2, "Y") + _field(4, "AveragePool") + _ints_attribute("kernel_shape", [block, block]) + _ints_attribute("strides", [block, block])
    out = size // block
    graph = _field(1, node) + _field(2, "g") + _field(11, _value_info("X", ["N", 3, size, size])) + _field(12, _value_info("Y", ["N", 3, out, out]))
    return _field(1, 8) + _field(7, graph) + _field(8, _field(1, "") + _field(2, 13))


def test_onnx_backbone_matches_block_mean(spark):
    from radiolake.operators.backbone import block_mean_backbone, extract_feature_maps, onnx_backbone

    path = tempfile.mkdtemp(prefix="run-") + "/pool.onnx"
    with open(path, "wb") as f:
        f.write(average_pool_model(4, 8))
    rng = np.random.default_rng(3)
    rows = [(f"i{k}", rng.normal(size=3 * 8 * 8).astype(np.float32).tolist(), [3, 8, 8]) for k in range(5)]
    df = spark.createDataFrame(rows, "image_index string, tensor array<float>, shape array<int>")
    a = {r.image_index: r.fmap for r in extract_feature_maps(df, onnx_backbone(path), 8, (3, 2, 2)).collect()}
    b = {r.image_index: r.fmap for r in extract_feature_maps(df, block_mean_backbone(4), 8, (3, 2, 2)).collect()}
    assert a.keys() == b.keys()
    assert all(np.allclose(a[k], b[k], atol=1e-5) for k in a)
