"""DataFrame-to-DataFrame operators over report lines, panels and profiles."""
