import pickle
import time

import numpy as np
from pyspark.sql import functions as F

from storecast.llm.id_bitmap import ByteTable, bitmap_of, marked
from storecast.session import SHUFFLE_CLEANUP, checkpointed


def test_checkpoints_leave_no_shuffle_files(spark):
    def shuffle_files():
        files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return {name for name in (files.apply(i).getName() for i in range(files.size())) if name.startswith("shuffle_")}

    before, setting = shuffle_files(), spark.conf.get(SHUFFLE_CLEANUP)
    rows = checkpointed(spark.range(1000).groupBy(F.col("id") % 7).count())
    assert len(rows.collect()) == 7
    assert spark.conf.get(SHUFFLE_CLEANUP) == setting
    for _ in range(50):  # Spark deletes them in the background
        if not shuffle_files() - before:
            break
        time.sleep(0.2)
    assert not shuffle_files() - before


def test_bitmaps_travel_compressed(spark):
    ids = spark.range(0, 3000, 3)
    bitmap = bitmap_of(ids, "id")
    packed = pickle.dumps(bitmap)
    assert len(packed) < len(bitmap.values) // 100
    copy = pickle.loads(packed)
    assert isinstance(copy, ByteTable) and np.array_equal(copy.values, bitmap.values)
    assert marked(copy, np.flatnonzero(np.unpackbits(bitmap.values, bitorder="little")) + 1).all()
