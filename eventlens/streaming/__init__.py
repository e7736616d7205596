"""The same profiles and monitors on the export feed read as a stream."""
