"""Pluggable text extraction from binary file content.

An extractor maps a binary column to a text column, returning null for unreadable files.
Examples are `Typeface.text`, `html_text` and the extractors built by `engine_extractor`.
"""

import subprocess
from collections.abc import Callable, Collection, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from threatsift.functions.evaluation import with_column_evaluated_once
from threatsift.functions.text import strip_tags, decode_utf8

Extractor = Callable[[Column], Column]

# An engine extracts text from a single file. It returns None for an unreadable file and should
# raise only on an engine failure, since an exception fails the job.
Engine = Callable[[bytes], str | None]


def with_text(files_df: DataFrame, content: str, extractor: Extractor) -> DataFrame:
    """Replace the binary content column with `text`, running the extractor once per file."""
    return with_column_evaluated_once(files_df, "text", extractor(col(content))).drop(
        content
    )


def html_text(content: Column) -> Column:
    """Decode HTML content as UTF-8 and replace each tag with a space."""
    return strip_tags(decode_utf8(content))


def engine_extractor(engine_factory: Callable[[], Engine]) -> Extractor:
    """Wrap a Python engine as an extractor, initialized once per task because models load slowly."""

    @arrow_udf("string")
    def extract_text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        engine = engine_factory()
        for batch in batches:
            texts = [
                None if content is None else engine(content)
                for content in batch.to_pylist()
            ]
            yield pa.array(texts, pa.string())

    return extract_text


def command_extractor(
    command: Sequence[str],
    timeout_seconds: float = 120,
    unreadable_exit_codes: Collection[int] = (1,),
) -> Extractor:
    """Build an extractor that runs a command on the executors, such as `tesseract stdin stdout`.

    The command reads a file from stdin and writes its text to stdout. Only an exit code in
    `unreadable_exit_codes` marks the file as unreadable. A crash or timeout fails the task so it
    is retried, since the file may still be readable and contain a threat.
    """

    def run_command(content: bytes) -> str | None:
        result = subprocess.run(
            command, input=content, capture_output=True, timeout=timeout_seconds
        )
        if result.returncode in unreadable_exit_codes:
            return None
        result.check_returncode()
        return result.stdout.decode(errors="replace")

    return engine_extractor(lambda: run_command)
