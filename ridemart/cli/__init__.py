"""The ``ridemart`` CLI. Results are written to stdout and logs to stderr."""

import logging
from collections.abc import Sequence

from pyspark.errors import AnalysisException

from ridemart.cli.arguments import build_parser
from ridemart.errors import RidemartError

log = logging.getLogger("ridemart")


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code. Unexpected exceptions propagate with a traceback."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s %(levelname)s: %(message)s")
    log.setLevel(logging.INFO)
    try:
        options.run(options)
    except RidemartError as error:
        log.error("%s", error)
        return 1
    except AnalysisException as error:
        log.error("%s", error.getMessage())
        return 1
    return 0
