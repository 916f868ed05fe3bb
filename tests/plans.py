import contextlib
import io


def plan_text(df) -> str:
    """The formatted physical plan that ``explain`` prints."""
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()
