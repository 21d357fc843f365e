-- uses: windows, scope, weekly, status
SELECT * FROM status
