"""File and directory utilities built on the Hadoop FileSystem API."""

import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from fnmatch import fnmatchcase
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from millrace.errors import InputError, MillraceError

# Matches names that are not hidden and do not start with 'part-', the prefix of Spark's output files.
_NON_PART_FILE_GLOB = "{[!_.p]*,p,p[!a]*,pa,pa[!r]*,par,par[!t]*,part,part[!-]*}"


class HiddenFile(NamedTuple):
    """A file that Spark's readers skip because its name starts with '_' or '.'."""

    uri: str
    name: str
    modified_ms: int


def list_matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    return [status.getPath().toString() for status in _glob(spark, pattern)]


def has_matching_paths(spark: SparkSession, pattern: str) -> bool:
    """Return whether a glob pattern matches any path, without transferring the matches out of the JVM."""
    return len(_glob(spark, pattern)) > 0


def has_data_files(spark: SparkSession, location: str) -> bool:
    """Return whether a location is a file or a directory with non-hidden entries for Spark to read."""
    path, file_system = _resolve_hadoop_path(spark, location)
    return file_system.isFile(path) or has_matching_paths(spark, f"{location}/[!_.]*")


def hidden_files(spark: SparkSession, location: str) -> list[HiddenFile]:
    """List files prefixed with '_' or '.' at or directly under a location, excluding success markers and checksums."""
    parent, separator, basename = location.rstrip("/").rpartition("/")
    siblings = (
        _glob(spark, f"{parent}{separator}[_.]*")
        if basename.startswith((*"_.*?[",))
        else []
    )
    matches = [
        status
        for status in siblings
        if fnmatchcase(status.getPath().getName(), basename)
    ]
    files = (
        HiddenFile(
            status.getPath().toUri().toString(),
            status.getPath().getName(),
            status.getModificationTime(),
        )
        for status in (*matches, *_glob(spark, f"{location}/[_.]*"))
        if status.isFile()
    )
    return [
        file for file in files if not re.fullmatch(r"_SUCCESS|\..*\.crc", file.name)
    ]


def copy_file(spark: SparkSession, source_uri: str, target: str) -> None:
    """Stream a file to ``target``, which must not already exist and may be on another file system."""
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    source = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(
        getattr(spark._jvm, "java.net.URI")(source_uri)
    )
    target_path, file_system = _resolve_hadoop_path(spark, target)
    copy_bytes = getattr(spark._jvm, "org.apache.hadoop.io.IOUtils").copyBytes
    copy_bytes(
        source.getFileSystem(hadoop_conf).open(source),
        file_system.create(target_path, False),
        hadoop_conf,
    )


def is_write_complete(spark: SparkSession, location: str) -> bool:
    """Return whether a directory has the ``_SUCCESS`` marker of a completed Spark write."""
    return has_matching_paths(spark, f"{location}/_SUCCESS")


def require_existing_path(spark: SparkSession, location: str) -> str:
    """Return ``location``, or raise ``InputError`` if it does not exist."""
    if not has_matching_paths(spark, location):
        raise InputError(f"input not found: {location}")
    return location


def require_overwritable_path(spark: SparkSession, location: str) -> str:
    """Return ``location`` if it is new or contains only previous output; otherwise raise to prevent data loss."""
    unexpected_paths = [
        path
        for path in list_matching_paths(spark, f"{location}/{_NON_PART_FILE_GLOB}")
        if "=" not in path.split("/")[-1]
    ]
    path, file_system = _resolve_hadoop_path(spark, location)
    if unexpected_paths or file_system.isFile(path):
        raise MillraceError(
            f"will not replace {location}: {(unexpected_paths or [location])[0]} is no part of an earlier output"
        )
    return location


@contextmanager
def reading() -> Iterator[None]:
    """Convert a Spark file read failure into an ``InputError`` that identifies the file."""
    try:
        yield
    except Py4JJavaError as error:
        if error_match := re.search(
            r"\[(?:FAILED_READ_FILE|CANNOT_READ_FILE_FOOTER)[\w.]*\] (.*)", str(error)
        ):
            raise InputError(f"input is unreadable: {error_match[1]}") from error
        raise


def _glob(spark: SparkSession, pattern: str) -> Sequence[JavaObject]:
    path, file_system = _resolve_hadoop_path(spark, pattern)
    return file_system.globStatus(path) or []


def _resolve_hadoop_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path, path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
