"""``python -m eventloom ...`` runs the streaming-job launcher."""

from eventloom.apps import main

main()
