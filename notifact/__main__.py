from notifact.cli import main

main()
