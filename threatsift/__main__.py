from threatsift.cli import main

main()
