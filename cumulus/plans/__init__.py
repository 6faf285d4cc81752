"""Plans that compose sources and operators into the consolidation and its analyses."""
