"""An external consumer's mirror of the public dataset, updated incrementally using only the manifest."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from downbeat.sources import schemas
from downbeat.sources.keyed import KeyedTable
from downbeat.sources.partitioned import load_paths


class DatasetMirror:
    """Stores imported rows and their source URLs under `path`.

    Rows and URLs are committed atomically, so a failed or interrupted import has no effect and is safe to retry.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        schema = f"{schemas.PUBLISHED_FILE}, import_number int, url string"
        self._table = KeyedTable(spark, path, schema, ["import_number"])

    def import_new_files(
        self, manifest: DataFrame, public_base: str, source_dir: str
    ) -> int:
        """Import the files whose manifest URLs have not been imported yet, and return the file count.

        `source_dir` is the Spark-readable path of the files served at `public_base`. A dead link raises ValueError.
        """
        # Spark's reader needs a list of paths. The collect is bounded because each week has a fixed number of files.
        urls = [
            row.url
            for row in manifest.select("url")
            .subtract(self.links().select("url"))
            .collect()
        ]
        if not urls:
            return 0
        reader = (
            self.spark.read.format("parquet")
            .schema(schemas.PUBLISHED_FILE)
            .option("ignoreMissingFiles", False)
        )
        try:
            df = load_paths(
                self.spark,
                reader,
                source_dir,
                [_relative_path(url, public_base) for url in urls],
            )
        except AnalysisException as error:
            raise ValueError(
                f"the manifest has a dead link: {error.getMessage()}"
            ) from error
        (import_number,) = (
            self._table.read().agg(F.zeroifnull(F.max("import_number")) + 1).first()
        )
        imported = df.unionByName(
            self.spark.createDataFrame(urls, "string").toDF("url"),
            allowMissingColumns=True,
        )
        self._table.upsert(imported.withColumn("import_number", F.lit(import_number)))
        return len(urls)

    def read(self) -> DataFrame:
        """Read the mirrored rows, each with its `import_number`."""
        return self._table.read().filter(F.isnull("url")).drop("url")

    def links(self) -> DataFrame:
        """Read the `url` and `import_number` of every imported file."""
        return (
            self._table.read().filter(F.isnotnull("url")).select("url", "import_number")
        )


def _relative_path(url: str | None, public_base: str) -> str:
    base = f"{public_base.rstrip('/')}/"
    if not url or not url.startswith(base) or ".." in url.split("/"):
        raise ValueError(f"the manifest has a link outside {public_base}: {url}")
    return url.removeprefix(base).replace("%3D", "=")
