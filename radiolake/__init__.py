"""radiolake: Spark jobs over labelled radiograph collections.

The package turns the data work of a chest radiograph study into DataFrame
operators that run on a Spark cluster: scanning decoded images and label
files, selecting cohorts, preparing augmented training sets, pooling
feature maps, scoring with a saved multi-label head, reporting exact ROC
AUC, following training logs and drawing class activation maps.

Layout:

* ``radiolake.sources``   readers of the input tables and writers of exports
* ``radiolake.functions`` column expressions (path keys, label vectors, ...)
* ``radiolake.operators`` DataFrame -> DataFrame operators
* ``radiolake.plans``     end-to-end jobs taking ``(spark, data_dir)``
* ``radiolake.streaming`` the incremental epoch log over the batch loss log
"""

__version__ = "0.1.0"
