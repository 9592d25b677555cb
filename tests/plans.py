"""Reading physical plans in tests."""

import contextlib
import io


def formatted_plan(df) -> str:
    """The text of ``df.explain("formatted")``."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()
