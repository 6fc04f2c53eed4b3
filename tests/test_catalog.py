from pyspark.sql import types as T

from storecast.sinks.catalog import create_table, drop_table, insert_by_name

SCHEMA = T.StructType([T.StructField("manager_id", T.LongType()), T.StructField("manager_name", T.StringType())])


def test_create_keep_reset_and_drop(spark):
    name = create_table(spark, "staging", "managers_test", SCHEMA, replace=True)
    insert_by_name(spark.createDataFrame([("Ann", 1)], "manager_name string, manager_id int"), name)
    assert spark.table(name).collect()[0]["manager_id"] == 1
    create_table(spark, "staging", "managers_test", SCHEMA)
    assert spark.table(name).count() == 1
    create_table(spark, "staging", "managers_test", SCHEMA, replace=True)
    assert spark.table(name).count() == 0
    assert spark.table(name).schema == SCHEMA
    drop_table(spark, "staging", "managers_test")
    assert not spark.catalog.tableExists("staging.managers_test")
