"""One function per report or run over a folder of input tables."""
