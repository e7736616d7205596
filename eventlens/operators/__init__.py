"""DataFrame-to-DataFrame operators over events and actor rows."""
