"""Multi-step plans that build, export, load and maintain the graph of any mapping."""
