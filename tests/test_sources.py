"""Reading real files: image folders, label and manifest CSVs, file listings."""

import os
import tempfile

import numpy as np
from pyspark.sql import functions as F
from radiolake.sources.files import list_image_files
from radiolake.sources.images import image_fields, valid_images
from radiolake.sources.labels import read_manifest_csv, scan_manifest


def test_manifest_csv(spark):
    root = tempfile.mkdtemp(prefix="run-")
    with open(f"{root}/m.csv", "w") as f:
        f.write("Image Index,fold,atelectasis,cardiomegaly\nx.png,train,1.0,oops\ny.png,test,,0\n")
    m = read_manifest_csv(spark, f"{root}/m.csv", ["atelectasis", "cardiomegaly"])
    rows = {r.image_index: (r.atelectasis, r.cardiomegaly) for r in m.collect()}
    assert rows == {"x.png": (1.0, None), "y.png": (None, 0.0)}
    vec = scan_manifest(m.withColumn("patient_id", F.lit(1)), ["atelectasis", "cardiomegaly"]).collect()
    assert sorted(r.n_missing for r in vec) == [1, 1]
