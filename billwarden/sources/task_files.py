"""File access from executor tasks, where Python cannot use the Hadoop FileSystem API."""

import re
from urllib.parse import quote

from pyarrow import fs

from billwarden.services.shipping import register_pickle_by_value

register_pickle_by_value(__name__)


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark path to a PyArrow file system and the path within it."""
    if path.startswith(("file:", "/")):
        return fs.LocalFileSystem(), path.removeprefix("file:")
    return fs.FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", path), safe="/:@"))
