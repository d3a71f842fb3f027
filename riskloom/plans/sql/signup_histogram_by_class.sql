SELECT * EXCLUDE (feature) FROM chart_bins WHERE feature = 'signup'
