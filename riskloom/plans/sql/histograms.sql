SELECT * EXCLUDE (class) FROM chart_bins WHERE feature <> 'signup'
