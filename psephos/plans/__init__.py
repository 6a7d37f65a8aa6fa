"""Plans: the layer graph over a source folder, the end-to-end flow and the named jobs."""
