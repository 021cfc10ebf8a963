"""Writers for job output: tab-separated text, sharded text and key/value SequenceFiles."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from katalo.session import scratch_path

INT32_MIN, INT32_MAX = -(2**31), 2**31 - 1


def kv_lines(df: DataFrame, key: str, value: str) -> DataFrame:
    """``key<TAB>value`` text, no header, quoting or escaping (a NULL side prints as empty)."""
    return df.select(
        F.concat_ws("\t", F.coalesce(F.col(key).cast("string"), F.lit("")),
                    F.coalesce(F.col(value).cast("string"), F.lit(""))).alias("value")
    )


def write_kv_text(df: DataFrame, path: str, key: str, value: str) -> None:
    """Write ``key<TAB>value`` lines. Fails if ``path`` exists.

    A sorted input becomes part files that are in order by name and inside,
    so no single task has to write them all.
    """
    kv_lines(df, key, value).write.mode("errorifexists").text(path)


def write_sharded(df: DataFrame, path: str, key: str, value: str, shards: int = 3) -> None:
    """Put each key in file ``(key AND 0x7fffffff) mod shards``, keys ascending within a file.

    ``repartitionById`` sends each row to exactly the partition its shard
    number names, so file ``part-0000i`` holds shard i.
    """
    shard = F.col(key).cast("int").bitwiseAND(F.lit(0x7FFFFFFF)) % F.lit(shards)
    placed = df.repartitionById(shards, shard).sortWithinPartitions(key)
    kv_lines(placed, key, value).write.mode("errorifexists").text(path)


def write_sequence_file(df: DataFrame, path: str, key: str, value: str) -> None:
    """Write (text key, 32-bit int value) pairs as a Hadoop SequenceFile of ``Text``/``IntWritable``.

    Counts that do not fit 32 bits fail the job with a clear error instead
    of being widened or wrapped.
    """
    checked = df.select(
        F.col(key).cast("string").alias("k"),
        F.when(
            (F.col(value) < INT32_MIN) | (F.col(value) > INT32_MAX),
            F.raise_error(F.concat(F.lit("value does not fit 32 bits: "), F.col(value).cast("string"))),
        ).otherwise(F.col(value)).cast("int").alias("v"),
    )
    checked.rdd.map(lambda r: (r["k"], r["v"])).saveAsSequenceFile(path)


def read_sequence_file(spark: SparkSession, path: str, key: str = "label", value: str = "cnt") -> DataFrame:
    """Read a (Text, IntWritable) SequenceFile back as ``key string, value int``."""
    pairs = spark.sparkContext.sequenceFile(path, "org.apache.hadoop.io.Text", "org.apache.hadoop.io.IntWritable")
    return spark.createDataFrame(pairs, f"{key} string, {value} int")


def write_record_file(df: DataFrame, path: str, key: str, value: str) -> None:
    """Write (64-bit integer key, text value) records as a Hadoop SequenceFile of ``LongWritable``/``Text``.

    The rows go from the JVM to the file. Through Python, keys that fit 32 bits
    would become ``IntWritable``. A null key or value fails the job.
    """
    jvm = df.sparkSession.sparkContext._jvm
    encoders, tag, writable = jvm.org.apache.spark.sql.Encoders, jvm.scala.reflect.ClassTag, jvm.org.apache.spark.WritableFactory
    filled = df.select(*(F.coalesce(F.col(c).cast(kind), F.raise_error(F.lit(f"null {c}"))) for c, kind in ((key, "long"), (value, "string"))))
    pairs = getattr(filled._jdf, "as")(encoders.tuple(encoders.LONG(), encoders.STRING())).rdd()
    text = tag.apply(jvm.java.lang.Class.forName("java.lang.String"))
    (jvm.org.apache.spark.rdd.RDD
     .rddToSequenceFileRDDFunctions(pairs, tag.Long(), text, writable.longWritableFactory(), writable.stringWritableFactory())
     .saveAsSequenceFile(path, jvm.scala.Option.empty()))


def write_table(df: DataFrame, path: str) -> None:
    """Write a typed result as a Parquet table. Fails if ``path`` exists."""
    df.write.mode("errorifexists").parquet(path)


def finished_folders(spark: SparkSession, pattern: str) -> list[str]:
    """Folders that match ``pattern`` and hold a whole output, in order of their names.

    Spark marks an output as whole at its very end, so one that was cut short
    is left out.
    """
    mark = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(os.path.join(pattern, "_SUCCESS"))
    found = mark.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(mark)
    return sorted(status.getPath().getParent().toString() for status in found or [])


def through_scratch(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder of the shared scratch space and read it back.

    What follows reads the rows instead of computing them again, also after an
    executor is lost.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
