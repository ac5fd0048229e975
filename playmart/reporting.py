"""Logging helper for reporting job results."""

import logging
import sys


def report(logger: logging.Logger, message: str) -> None:
    """Log `message` at INFO level, or print it to stderr if that level is disabled."""
    if logger.isEnabledFor(logging.INFO):
        logger.info("%s", message)
    else:
        print(message, file=sys.stderr)
