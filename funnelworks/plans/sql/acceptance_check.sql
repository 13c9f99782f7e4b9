SELECT * FROM control_checks WHERE tabla <> 'corregida'
