"""Readers and writers. All locations are Hadoop paths, so local directories, HDFS and object stores are supported."""
