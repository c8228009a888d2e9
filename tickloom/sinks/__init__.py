"""Writers for folders, text files, the console and incrementally written tables."""
