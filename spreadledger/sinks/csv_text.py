"""CSV settings under which text survives: outer spaces, quotes, backslashes and empty strings."""

from __future__ import annotations

#: For writers. By default Spark trims text and escapes quotes with a backslash.
KEEP_TEXT = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "escape": '"'}

#: For readers. The null marker cannot occur in the files, so only unquoted empty fields become NULL.
READ_TEXT = {"escape": '"', "nullValue": "\u0000"}
