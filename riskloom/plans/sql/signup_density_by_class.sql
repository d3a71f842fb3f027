SELECT * EXCLUDE (feature) FROM chart_curves WHERE feature = 'signup'
