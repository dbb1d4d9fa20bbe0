"""``python -m devicewire`` runs the command-line jobs (see ``devicewire.jobs``)."""

import sys

from devicewire.jobs import main

main(sys.argv[1:])
