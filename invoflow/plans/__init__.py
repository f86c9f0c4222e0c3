"""The jobs: rollups, queues, searches, documents, finance, dashboards, registers, change sets, reads."""
