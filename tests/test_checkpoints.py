"""How stream queries write their checkpoints."""

import json
import os

from vidpulse.streaming import checkpoints


def test_a_checkpoint_on_a_disk_is_written_without_child_processes(spark, scratch):
    key = "spark.sql.streaming.checkpointFileManagerClass"
    seen = []
    writer = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load().writeStream
    writer = writer.foreachBatch(lambda batch, _: seen.append(batch.sparkSession.conf.get(key, None)))
    checkpoints.start(spark, writer, f"{scratch}/chk", True, None).awaitTermination()
    assert seen and all(name.endswith(".FileSystemBasedCheckpointFileManager") for name in seen)
    assert spark.conf.get(key, None) is None


def test_a_stream_on_a_disk_writes_no_checksum_files(spark, scratch):
    os.makedirs(f"{scratch}/in")
    for i in range(3):
        with open(f"{scratch}/in/{i}.json", "w") as f:
            json.dump({"n": i}, f)
    files = spark.readStream.schema("n int").option("maxFilesPerTrigger", 1).json(f"{scratch}/in")
    writer = files.writeStream.format("parquet").option("path", f"{scratch}/out")
    checkpoints.start(spark, writer, f"{scratch}/chk", True, None).awaitTermination()
    written = [name for top in ("chk", "out") for _, _, names in os.walk(f"{scratch}/{top}") for name in names]
    assert not [name for name in written if name.endswith(".crc")]
    assert sorted(r.n for r in spark.read.parquet(f"{scratch}/out").collect()) == list(range(3))
    assert spark.conf.get("fs.file.impl", None) is None
