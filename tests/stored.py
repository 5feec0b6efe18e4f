"""What a query leaves in the folder that it shares with all tasks."""

import os


def stored_bytes(spark, run) -> int:
    """Bytes that ``run()`` adds to the shared folder."""
    def size():
        top = spark.conf.get("spark.checkpoint.dir").removeprefix("file:")
        return sum(os.path.getsize(os.path.join(d, f)) for d, _, names in os.walk(top) for f in names)

    before = size()
    run()
    return size() - before
