SELECT * EXCLUDE (class) FROM chart_curves WHERE feature <> 'signup'
